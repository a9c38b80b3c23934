"""SimHash fingerprints of documents and the search for close ones, in native Spark SQL.

A fingerprint has 128 bits in two longs. Every pair of neighbouring words is a term; its hash
votes on each bit with the weight of the term, its length. Close fingerprints are found with
block tables: the bits are cut into eight ranges, each table is keyed by two of them, and two
fingerprints that differ in at most six bits agree on at least two ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from provmesh.llm.common import stage

BITS = 128
MAX_BITS = 6
RANGES = 8  # of 16 bits
LANES = (1 << 32) | 1  # two 32-bit counters in one long


def _terms(text: Column) -> Column:
    """(hash, weight) of every two neighbouring words; of the only word if there is just one."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))).alias("a"),
                         F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))).alias("b"))
    return F.transform(pairs, lambda p: F.struct(
        F.xxhash64(p["a"], p["b"]).alias("hash"),
        (F.length(p["a"]) + F.coalesce(F.length(p["b"]), F.lit(0))).cast("long").alias("weight")))


def _votes(half: str) -> Column:
    """Weighted counts of the set bits of one hash, as 32 longs that count two bits each."""
    sums = (f"sum((shiftrightunsigned({half}, {i}) & {LANES}L) * weight)" for i in range(32))
    return F.expr(f"array({', '.join(sums)})").alias(half)


def _majority(half: str) -> Column:
    """The long whose bits are set where more than half of the weight voted for them."""
    return F.expr(f"""coalesce(aggregate(sequence(0, 31), 0L, (found, i) -> found
        | if(2 * ({half}[i] & 4294967295) > total, shiftleft(1L, i), 0L)
        | if(2 * shiftrightunsigned({half}[i], 32) > total, shiftleft(1L, i + 32), 0L)), 0L)""").alias(half)


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with the fingerprint of each text as longs ``high`` and ``low``.

    The keys must tell rows apart. Texts without words, and missing ones, get fingerprint zero.
    If the rows are already partitioned by one of the keys, nothing is shuffled.
    """
    terms = texts.select(*keys, F.inline_outer(_terms(F.col(text))))
    high_low = terms.withColumns({"high": F.col("hash"), "low": F.xxhash64("hash")})
    sums = high_low.groupBy(*keys).agg(F.sum("weight").alias("total"), _votes("high"), _votes("low"))
    return sums.select(*keys, _majority("high"), _majority("low"))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Share of equal bits of two fingerprints, each given by its two columns."""
    apart = sum((F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b)), F.lit(0))
    return 1 - apart / F.lit(float(BITS))


def as_text(high: str, low: str) -> Column:
    """A fingerprint as 32 lowercase hex digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _ranges(high: Column, low: Column) -> list[Column]:
    return [F.shiftrightunsigned(half, shift).bitwiseAND(F.lit(0xFFFF)) for half in (high, low) for shift in (48, 32, 16, 0)]


def close_fingerprints(prints: DataFrame, queries: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """For each different query fingerprint, how many rows of ``prints`` are within ``max_bits``.

    Both inputs have columns ``high`` and ``low``; ``max_bits`` is at most six, so that two
    ranges of the bits are equal. Equal fingerprints are looked up once and counted by their
    number of rows. A pair that agrees on more ranges is taken from the table of the first two.
    """
    if not 0 <= max_bits <= RANGES - 2:
        raise ValueError(f"max_bits must be from 0 to {RANGES - 2}")

    def tables(rows: DataFrame) -> DataFrame:
        ranges = _ranges(F.col("high"), F.col("low"))
        keys = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.shiftleft(ranges[a], 16).bitwiseOR(ranges[b]).alias("key"))
                for b in range(RANGES) for a in range(b)]
        return rows.select("*", F.inline(F.array(*keys)))

    index = tables(prints.groupBy("high", "low").agg(F.count(F.lit(1)).alias("rows"))).alias("i")
    asked = tables(queries.select("high", "low").distinct()).alias("q")
    high, low = (F.col(f"i.{c}").bitwiseXOR(F.col(f"q.{c}")) for c in ("high", "low"))
    equal_before = sum((F.when((r == 0) & (F.col("q.b") > k), 1).otherwise(0)
                        for k, r in enumerate(_ranges(high, low)[:-1])), F.lit(0))
    near = asked.join(index, (F.col("i.a") == F.col("q.a")) & (F.col("i.b") == F.col("q.b"))
                      & (F.col("i.key") == F.col("q.key"))
                      & (F.bit_count(high) + F.bit_count(low) <= max_bits) & (equal_before == 1))
    return near.groupBy("q.high", "q.low").agg(F.sum("i.rows").alias("close_rows"))


def with_next(docs: DataFrame, shares: int) -> DataFrame:
    """Documents in shares of neighbouring ids, each beside the text of the next lower id.

    The lowest id is followed by the highest. Share limits are ids of the table itself, and the
    document at a limit is also given to the share above it, flagged ``guest``, so every share
    knows its neighbour and no task sees more than one share. ``place`` numbers a share's rows.
    Missing text counts as empty; a missing id comes below all others.
    """
    limits = docs.agg(F.percentile_approx("doc_id", [k / shares for k in range(1, shares)] or [1.0], 100 * shares)
                      .alias("inner"), F.max("doc_id").alias("top")).first()
    bounds = sorted({*(limits["inner"] or []), *([limits["top"]] if limits["top"] is not None else [])}) or [0]
    known = F.expr(f"array({', '.join(f'{b}L' for b in bounds)})")
    share = F.size(F.filter(known, lambda b: b < F.col("doc_id")))
    own = F.struct(share.alias("share"), F.lit(False).alias("guest"))
    above = F.struct(F.pmod(share + 1, F.lit(len(bounds))).alias("share"), F.lit(True).alias("guest"))
    at_limit = F.array_contains(known, F.col("doc_id"))
    spread = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
              .select("doc_id", "text",
                      F.explode(F.when(at_limit, F.array(own, above)).otherwise(F.array(own))).alias("to")))
    order = Window.partitionBy("share").orderBy(F.desc("guest"), "doc_id")
    return (spread.select("to.*", "doc_id", "text")
            .withColumns({"next_text": F.lag("text").over(order), "place": F.row_number().over(order)}))


def compare_with_edits(docs: DataFrame, shares: int | None = None) -> DataFrame:
    """Fingerprints of documents, of an edited version of each, and their likeness.

    The edited text has its second half replaced by the beginning of the next document, in
    descending order of id. Columns: doc_id, n_chars, edited_sha256, the fingerprints as longs
    (``high``, ``low``, ``edited_high``, ``edited_low``), near_edited and near_next. The texts
    are shuffled once; all later steps work inside the shares. An empty table gives no rows.
    """
    shares = shares or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    keys = ["share", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    texts = (with_next(docs, shares)
             .withColumns({"n_chars": F.length("text").cast("long"), "edited": F.coalesce(edited, F.lit(""))})
             .withColumn("edited_sha256", F.sha2("edited", 256))
             .select(*keys, F.explode(F.create_map(F.lit(False), F.col("text"), F.lit(True), F.col("edited")))
                     .alias("changed", "text")))
    prints = fingerprint(texts, [*keys, "changed"])
    pick = lambda c, changed: F.max(F.when(F.col("changed") == changed, F.col(c)))
    both = prints.groupBy(*keys).agg(pick("high", False).alias("high"), pick("low", False).alias("low"),
                                     pick("high", True).alias("edited_high"), pick("low", True).alias("edited_low"))
    order = Window.partitionBy("share").orderBy("place")
    return (both.withColumns({f"next_{c}": F.lag(c).over(order) for c in ("high", "low")})
            .where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", "high", "low", "edited_high", "edited_low",
                    likeness(("high", "low"), ("edited_high", "edited_low")).alias("near_edited"),
                    likeness(("high", "low"), ("next_high", "next_low")).alias("near_next")))


def fingerprint_report(docs: DataFrame, every: int = 100) -> DataFrame:
    """The comparison of :func:`compare_with_edits` with fingerprints as text.

    For documents whose id is a multiple of ``every``, ``close_docs`` counts the documents whose
    fingerprint is within six bits, the document itself included; it is NULL for the others.
    """
    compared = stage(compare_with_edits(docs), "fingerprints")
    asked = F.col("doc_id") % every == 0
    close = close_fingerprints(compared, compared.where(asked))
    counted = compared.where(asked).join(close, ["high", "low"], "left")
    rest = compared.where(~F.coalesce(asked, F.lit(False))).withColumn("close_rows", F.lit(None).cast("long"))
    return counted.unionByName(rest).select(
        "doc_id", "n_chars", "edited_sha256", as_text("high", "low").alias("fingerprint"),
        as_text("edited_high", "edited_low").alias("edited_fingerprint"), "near_edited", "near_next",
        F.col("close_rows").alias("close_docs"))
