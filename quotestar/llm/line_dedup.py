"""Remove boilerplate lines, known by the number of distinct sites that carry them.

Every line's sites go into a HyperLogLog sketch, which aggregation merges. The
estimate decides clear cases; lines near the threshold get exact distinct
counts. A boilerplate line stays in the document with the smallest id, so a page
mirrored by many sites keeps one whole copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct sites from which a line counts as boilerplate. Where one site holds much
# of the table, a line in 15 documents may be on few more sites than this.
MIN_SITES = 5
# log2 of a sketch's registers, and the relative error within which its estimate
# is not trusted: five standard errors of 1.04 / sqrt(4096).
SKETCH_SIZE, DOUBT = 12, 0.08


def _bare(line: Column) -> Column:
    """``line`` without white space around it, such as the carriage return of some line ends."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def line_sites(docs: DataFrame, site: str = "source") -> DataFrame:
    """``line`` (hash), ``site`` and ``doc_id`` of every non-blank line of ``docs``."""
    lines = F.filter(F.split("text", "\n"), lambda x: _bare(x) != "")
    return docs.select(F.explode(F.transform(lines, _line_hash)).alias("line"), F.col(site).alias("site"), "doc_id")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and ``first_doc`` of the lines seen on at least ``min_sites`` distinct sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), SKETCH_SIZE)).alias("sites"),
        F.min("doc_id").alias("first_doc")).where(F.col("sites") >= min_sites * (1 - DOUBT) - 1)
    sure = F.col("sites") > min_sites * (1 + DOUBT) + 1
    near = lines.join(spread.where(~sure), "line", "left_semi")
    exact = (near.where("site is not null").select("line", "site").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("exact")).where(F.col("exact") >= min_sites))
    return spread.join(exact, "line", "left").where(sure | F.col("exact").isNotNull()).select("line", "first_doc")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                       drop_emptied: bool = False) -> DataFrame:
    """``docs`` with the boilerplate lines of other documents cut out of ``text``.

    Lines end at line breaks and are compared without white space around them; blank
    lines stay. All columns are kept and all rows, except with
    ``drop_emptied`` those that lose their last non-blank line. Rows without a
    site, doc_id or text take part as far as they can: a missing site counts
    as none, and a missing text stays missing.
    """
    lines = line_sites(docs, site)
    found = (lines.select("line", "doc_id").join(boilerplate_lines(lines, min_sites), "line")
             .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
             .groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("line").alias("cut")))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("in_doc")), "left")
    left = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("cut", _line_hash(x)))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    rows = rows.select(F.col("doc").withField("text", text).alias("doc"), "cut")
    if drop_emptied:
        rows = rows.where(F.col("cut").isNull() | (_bare(F.regexp_replace("doc.text", "\n", "")) != ""))
    return rows.select("doc.*")
