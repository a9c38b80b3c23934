"""Lists of street words of any length."""

from pyspark.sql import functions as F

from provmesh.functions.address import abbreviate_words
from provmesh.operators.standardize import abbreviation_map


def test_long_and_empty_lists(spark):
    words = spark.range(30_000).select(F.concat(F.lit("WORD\""), "id").alias("word"), F.concat(F.lit("W'"), "id").alias("abbreviation"))
    lines = spark.createDataFrame([('1 WORD"7. WORD"29999 WORD"30000',), ("",), (None,)], "line string")
    for listed, expected in ((words, "1 W'7 W'29999 WORD\"30000"), (words.limit(0), '1 WORD"7. WORD"29999 WORD"30000')):
        short = lines.select(abbreviate_words("line", abbreviation_map(listed)).alias("line"))
        assert [r["line"] for r in short.collect()] == [expected, "", None]


def test_the_list_is_read_once(spark):
    words = spark.createDataFrame([("STREET", "ST")], "word string, abbreviation string")
    lines = spark.range(3).select(F.concat(F.lit("STREET "), "id").alias("line"))
    plan = lines.select(abbreviate_words("line", abbreviation_map(words)).alias("line"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "ST]" in plan
