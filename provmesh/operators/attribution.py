"""Finding the provider of an encounter: attribution by the best evidence, and mistyped NPIs.

Candidates are compared as compact summaries. A valid NPI is a ten-digit number, so a set of
candidates is stored as its size and its sum: taking a few candidates away leaves a size and a sum,
and when one candidate remains, the sum is that candidate. No encounter is ever joined to all
providers of a busy address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.functions.address import (EMPTY_SITE_ID, STRIP_CHARS, sql_chars, sql_standardized_fields,
                                        standardized_fields)
from provmesh.functions.names import sql_telling_words, telling_words
from provmesh.functions.npi import npi_format_ok, npi_luhn_ok, sql_npi_format_ok, sql_npi_luhn_ok
from provmesh.operators.activity import current_encounters
from provmesh.operators.standardize import trimmed_valid_npi
from provmesh.session import reliable_checkpoint


def name_words(name: str) -> Column:
    """The words of a name in a fixed order, without titles; empty for a missing name."""
    return F.coalesce(telling_words(name), F.array().cast("array<string>"))


def _longest(words: Column) -> Column:
    """One word of a name that tells people apart best: its longest."""
    return F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]


def _holds(words: str, listed: str) -> Column:
    return (F.size(words) > 0) & (F.size(F.array_except(words, listed)) == 0)


def _as_set(prefix: str, npi: Column) -> list[Column]:
    """Size and sum of distinct candidates; NULL candidates are not in the set."""
    return [F.count(npi).alias(f"{prefix}_n"), F.sum(npi.cast("long")).alias(f"{prefix}_sum")]


def _only(prefix: str) -> Column:
    """The one candidate that is left after those ruled out, or NULL."""
    left = F.col(f"{prefix}_n") - F.coalesce(F.col(f"no_{prefix}_n"), F.lit(0))
    total = F.col(f"{prefix}_sum") - F.coalesce(F.col(f"no_{prefix}_sum"), F.lit(0))
    return F.when(left == 1, F.lpad(total.cast("string"), 10, "0"))


def attribute_encounters(encounters: DataFrame, registry: DataFrame, reviews: DataFrame,
                         abbreviations: Column) -> DataFrame:
    """The provider of every current encounter and the evidence that names it.

    Tried in this order, and each only counts if it names exactly one valid NPI: the encounter's
    own NPI, the stewards' latest decisions, the registry providers at the site whose name has all
    words of the encounter's, and all registry providers at the site. Providers that stewards
    ruled out for the encounter are no candidates at its site, and the empty site has none.
    """
    def site(address):
        return standardized_fields(address, abbreviations)["std_site_id"].alias("std_site_id")

    current = reliable_checkpoint(
        current_encounters(encounters, "treating_provider_npi", "treating_provider_name", "encounter_location_address")
        .select("record_id", trimmed_valid_npi(F.col("treating_provider_npi")).alias("own_npi"),
                name_words("treating_provider_name").alias("words"), site("encounter_location_address")))
    listed = reliable_checkpoint(
        registry.select(trimmed_valid_npi(F.col("npi")).alias("npi"), name_words("provider_name").alias("listed_words"),
                        site("practice_address"))
        .where(F.col("npi").isNotNull() & (F.col("std_site_id") != EMPTY_SITE_ID)).distinct())

    decisions = (reviews.select("record_id", trimmed_valid_npi(F.col("candidate_npi")).alias("npi"), "decision",
                                F.struct("reviewed_ts", "review_id").alias("at"))
                 .where(F.col("npi").isNotNull())
                 .groupBy("record_id", "npi").agg(F.max_by("decision", "at").alias("decision")))
    confirmed = (decisions.where("decision = 'match'").groupBy("record_id")
                 .agg(F.when(F.count("npi") == 1, F.min("npi")).alias("reviewed_npi")))

    at_site = (listed.select("std_site_id", "npi").distinct()
               .groupBy("std_site_id").agg(*_as_set("site", F.col("npi"))))
    open_rows = current.where(F.col("own_npi").isNull())
    by_name = (open_rows.where(F.size("words") > 0).select("std_site_id", "words").distinct()
               .withColumn("word", _longest(F.col("words")))
               .join(listed.withColumn("word", F.explode("listed_words")), ["std_site_id", "word"])
               .where(_holds("words", "listed_words"))
               .select("std_site_id", "words", "npi").distinct()
               .groupBy("std_site_id", "words").agg(*_as_set("name", F.col("npi"))))
    ruled_out = (decisions.where("decision = 'no_match'").join(open_rows, "record_id")
                 .join(listed, ["std_site_id", "npi"])
                 .groupBy("record_id", "npi").agg(F.max(_holds("words", "listed_words")).alias("named"))
                 .groupBy("record_id").agg(*_as_set("no_site", F.col("npi")),
                                           *_as_set("no_name", F.when(F.col("named"), F.col("npi")))))

    found = (open_rows.join(confirmed, "record_id", "left").join(ruled_out, "record_id", "left")
             .join(at_site, "std_site_id", "left").join(by_name, ["std_site_id", "words"], "left")
             .select("record_id", "std_site_id", "reviewed_npi", _only("name").alias("named_npi"),
                     _only("site").alias("site_npi")))
    method = (F.when(F.col("reviewed_npi").isNotNull(), "review").when(F.col("named_npi").isNotNull(), "name")
              .when(F.col("site_npi").isNotNull(), "address").otherwise("none"))
    own = current.where(F.col("own_npi").isNotNull()).select(
        "record_id", "std_site_id", F.col("own_npi").alias("provider_npi"), F.lit("npi").alias("method"))
    return own.unionByName(found.select(
        "record_id", "std_site_id", F.coalesce("reviewed_npi", "named_npi", "site_npi").alias("provider_npi"),
        method.alias("method")))


# --- mistyped NPIs -------------------------------------------------------------------------------

def typing_slips(npi: Column) -> Column:
    """All ten-digit numbers with one digit changed or two neighbouring digits swapped."""
    def changed(at):
        return F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.concat(
            F.substring(npi, F.lit(1), at - 1), digit.cast("string"), F.substring(npi, at + 1, F.lit(10))))

    def swapped(at):
        return F.concat(F.substring(npi, F.lit(1), at - 1), F.substring(npi, at + 1, F.lit(1)),
                        F.substring(npi, at, F.lit(1)), F.substring(npi, at + 2, F.lit(10)))

    return F.array_distinct(F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(10)), changed)),
                                     F.transform(F.sequence(F.lit(1), F.lit(9)), swapped)))


def repair_mistyped_npis(encounters: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry NPIs that encounters with a wrong check digit may have meant.

    A candidate is one typing slip away and lists a provider whose name has all words of the name
    on at least one of the encounters. Encounters are first counted per cited NPI and name.
    """
    npi = F.btrim("treating_provider_npi", F.lit(STRIP_CHARS))
    cited = (current_encounters(encounters, "treating_provider_npi", "treating_provider_name")
             .select(npi.alias("cited_npi"), name_words("treating_provider_name").alias("words"))
             .where(npi_format_ok("cited_npi") & ~npi_luhn_ok("cited_npi"))
             .groupBy("cited_npi", "words").agg(F.count(F.lit(1)).alias("encounters")))
    totals = cited.groupBy("cited_npi").agg(F.sum("encounters").alias("encounter_count"))
    slips = (totals.select("cited_npi", F.explode(typing_slips(F.col("cited_npi"))).alias("candidate_npi"))
             .where(npi_luhn_ok("candidate_npi")))
    listed = registry.select(trimmed_valid_npi(F.col("npi")).alias("candidate_npi"),
                             name_words("provider_name").alias("listed_words")).distinct()
    backed = (slips.join(listed, "candidate_npi").join(cited, "cited_npi")
              .where(_holds("words", "listed_words"))
              .select("cited_npi", "candidate_npi", "words", "encounters").distinct()
              .groupBy("cited_npi", "candidate_npi").agg(F.sum("encounters").alias("supporting_count")))
    return backed.join(totals, "cited_npi").select("cited_npi", "candidate_npi", "encounter_count", "supporting_count")


# --- reference SQL (DuckDB) --------------------------------------------------------------

def _sql_trimmed(expr: str) -> str:
    return f"trim({expr}, {sql_chars(STRIP_CHARS)})"


def _sql_site(address: str) -> str:
    return sql_standardized_fields(address, "wm.m")["std_site_id"]


_WORDS_CTE = "wm AS (SELECT map(list(word), list(abbreviation)) AS m FROM street_words)"
_CURRENT_CTE = "cur AS (SELECT DISTINCT ON (record_id) * FROM encounters ORDER BY record_id, received_ts DESC)"

ATTRIBUTE_ENCOUNTERS_SQL = f"""
WITH {_WORDS_CTE}, {_CURRENT_CTE},
e AS (SELECT record_id, {_sql_trimmed('treating_provider_npi')} AS npi, {_sql_site('encounter_location_address')} AS site,
             {sql_telling_words('treating_provider_name')} AS words FROM cur, wm),
r AS (SELECT DISTINCT {_sql_trimmed('npi')} AS npi, {_sql_site('practice_address')} AS site,
             {sql_telling_words('provider_name')} AS words FROM npi_registry, wm
      WHERE {sql_npi_luhn_ok(_sql_trimmed('npi'))}),
d AS (SELECT DISTINCT ON (record_id, npi) record_id, npi, decision
      FROM (SELECT *, {_sql_trimmed('candidate_npi')} AS npi FROM match_reviews)
      WHERE {sql_npi_luhn_ok('npi')} ORDER BY record_id, npi, reviewed_ts DESC, review_id DESC),
c AS (SELECT e.record_id, r.npi, len(e.words) > 0 AND list_has_all(r.words, e.words) AS named
      FROM e JOIN r ON r.site = e.site AND e.site <> '{EMPTY_SITE_ID}'
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.record_id = e.record_id AND d.npi = r.npi AND decision = 'no_match')),
n AS (SELECT record_id, count(DISTINCT npi) AS at_site, min(npi) AS site_npi,
             count(DISTINCT npi) FILTER (WHERE named) AS by_name, min(npi) FILTER (WHERE named) AS named_npi
      FROM c GROUP BY record_id),
m AS (SELECT record_id, count(*) AS confirmed, min(npi) AS npi FROM d WHERE decision = 'match' GROUP BY record_id)
SELECT e.record_id, e.site AS std_site_id,
       CASE WHEN coalesce({sql_npi_luhn_ok('e.npi')}, false) THEN e.npi WHEN confirmed = 1 THEN m.npi
            WHEN by_name = 1 THEN named_npi WHEN at_site = 1 THEN site_npi END AS provider_npi,
       CASE WHEN coalesce({sql_npi_luhn_ok('e.npi')}, false) THEN 'npi' WHEN confirmed = 1 THEN 'review'
            WHEN by_name = 1 THEN 'name' WHEN at_site = 1 THEN 'address' ELSE 'none' END AS method
FROM e LEFT JOIN n USING (record_id) LEFT JOIN m USING (record_id)"""

REPAIR_MISTYPED_NPIS_SQL = f"""
WITH {_CURRENT_CTE},
e AS (SELECT record_id, {_sql_trimmed('treating_provider_npi')} AS cited,
             {sql_telling_words('treating_provider_name')} AS words FROM cur),
bad AS (SELECT * FROM e WHERE {sql_npi_format_ok('cited')} AND NOT {sql_npi_luhn_ok('cited')}),
r AS (SELECT DISTINCT {_sql_trimmed('npi')} AS npi, {sql_telling_words('provider_name')} AS words FROM npi_registry
      WHERE {sql_npi_luhn_ok(_sql_trimmed('npi'))}),
near AS (SELECT c.cited, n.npi FROM (SELECT DISTINCT cited FROM bad) c JOIN (SELECT DISTINCT npi FROM r) n
         ON hamming(c.cited, n.npi) = 1 OR hamming(c.cited, n.npi) = 2 AND damerau_levenshtein(c.cited, n.npi) = 1)
SELECT near.cited AS cited_npi, near.npi AS candidate_npi,
       (SELECT count(*) FROM bad b WHERE b.cited = near.cited) AS encounter_count,
       count(DISTINCT bad.record_id) AS supporting_count
FROM near JOIN bad ON bad.cited = near.cited
JOIN r ON r.npi = near.npi AND len(bad.words) > 0 AND list_has_all(r.words, bad.words)
GROUP BY near.cited, near.npi"""
