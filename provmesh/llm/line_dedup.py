"""Removal of boilerplate lines, judged within each site, in native Spark SQL.

A line that stands on many different pages of a site is part of the site's frame (menus,
notices, licence lines) and not of its documents. Copies of one document aren't different
pages, also when each has a few words changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import stage

MAX_SHARE = 0.01
MIN_PAGES = 3
SHARES = 16  # parts of a site whose pages are handled apart from each other


def _line_keys(text: Column) -> Column:
    """64-bit hashes of a text's lines without outer white space; blank lines have none."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _parts(line: Column) -> Column:
    """Hashes of a line's clauses, or of its halves if it has one clause. A changed word alters one of them."""
    clauses = F.split(line, r"(?<=[.,;:!?])\s+")
    words = F.split(line, r"\s+")
    half = (F.size(words) / 2).cast("int")
    halves = F.array(F.slice(words, F.lit(1), half), F.slice(words, half + 1, F.size(words)))
    return F.when((F.size(clauses) > 1) | (F.size(words) < 6), F.transform(clauses, lambda part: F.xxhash64(part))).otherwise(
        F.transform(halves, lambda part: F.xxhash64(F.array_join(part, " "))))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_share`` of its pages.

    Pages with the same text count once. Lines and parts of lines that are frequent on the site are
    found first; what is left of a page decides whether it is a page of its own. Pages are grouped by
    a line out of the rarest frequent ones that they have. A group in which most pages have nothing
    of their own are copies of one document, and counts as one page. A line on fewer than
    ``min_pages`` pages is never boilerplate. A site has at most (lines per page / ``max_share``)
    such lines, whatever its number of pages.
    """
    lines = F.filter(F.transform(F.split(F.col(text), "\n"), lambda line: F.trim(line)), lambda line: line != "")
    pages = stage(docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
                  .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"),
                          F.transform(lines, lambda line: F.struct(
                              F.xxhash64(line).alias("key"), _parts(line).alias("parts"))).alias("lines"))
                  .dropDuplicates(["site", "page"]), "page-lines")
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))

    def frequent(keys: Column) -> DataFrame:
        counts = (pages.select("site", F.explode(F.array_distinct(keys)).alias("key")).groupBy("site", "key")
                  .agg(F.count(F.lit(1)).alias("on_pages")).where(F.col("on_pages") >= min_pages))
        return counts.join(totals, "site").where(F.col("on_pages") > max_share * F.col("pages"))

    line_keys, part_keys = F.col("lines.key"), F.flatten("lines.parts")
    # A line that is frequent is looked up as a whole, so its parts are only needed on sites with such lines.
    known = (frequent(line_keys).groupBy("site").agg(F.collect_list(F.struct("on_pages", "key")).alias("common"))
             .join(frequent(part_keys).groupBy("site").agg(F.collect_list("key").alias("common_parts")), "site", "left")
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    here = F.filter("common", lambda c: F.array_contains(F.col("keys"), c["key"]))
    rare = F.filter("here", lambda c: c["on_pages"] <= 2 * F.array_min("here")["on_pages"])
    other = F.filter("lines", lambda line: ~F.array_contains(F.col("here.key"), line["key"]))
    own = F.exists("other", lambda line: 2 * F.size(F.array_except(line["parts"], F.coalesce(
        "common_parts", F.array().cast("array<long>")))) > F.size(F.array_distinct(line["parts"])))
    seen = (pages.withColumns({"share": F.pmod("page", F.lit(SHARES)).cast("int"), "keys": line_keys})
            .join(known, ["site", "share"]).withColumn("here", here).where(F.size("here") > 0)
            .withColumn("other", other)
            .select("site", F.array_min(F.transform(rare, lambda c: c["key"])).alias("group"), own.alias("own"),
                    F.explode("here.key").alias("line")))
    groups = seen.groupBy("site", "line", "group").agg(F.count(F.lit(1)).alias("pages_in"), F.count_if("own").alias("own"))
    different = F.when(2 * F.col("own") > F.col("pages_in"), F.col("pages_in")).otherwise(1)
    return (groups.groupBy("site", "line").agg(F.sum(different).alias("on_pages")).where(F.col("on_pages") >= min_pages)
            .join(totals, "site").where(F.col("on_pages") > max_share * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("frame")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES, count_as: str | None = "dropped_lines") -> DataFrame:
    """The documents without their site's boilerplate lines, and ``dropped_lines``, their number.

    All other lines, blank ones too, stay as they are and in order. A document that has nothing
    but boilerplate keeps it, so no document is emptied. Missing texts stay missing, and
    documents without a site stay whole. Other columns and repeated rows are kept; ``count_as``
    names the new column, which replaces one of that name, or is None for none.
    """
    frames = stage(boilerplate_lines(docs, site, text, max_share, min_pages), "boilerplate").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(site).alias("site"),
                       F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(SHARES)).cast("int").alias("share"))
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), _line_keys(F.col("text")).alias("key"))
    kept = F.filter(lines, lambda x: x["key"].isNull() | ~F.array_contains("frame", x["key"]))
    marked = rows.join(frames, ["site", "share"], "left").withColumn(
        "kept", F.when(F.col("frame").isNotNull() & F.col("text").isNotNull(), kept))
    changed = F.coalesce(F.exists("kept", lambda x: x["key"].isNotNull()), F.lit(False))
    out = {c: F.col("row").getField(c) for c in docs.columns}
    out[text] = F.when(changed, F.array_join(F.col("kept.line"), "\n")).otherwise(F.col("text"))
    if count_as:
        out[count_as] = F.when(changed, F.size(F.split("text", "\n")) - F.size("kept")).otherwise(0)
    return marked.select(*[value.alias(name) for name, value in out.items()])
