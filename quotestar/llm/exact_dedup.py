"""Exact duplicates by chunk recipes, without moving long documents again and again.

Every normalised text is cut into chunks where its content says so, at the end
of a sentence after a minimum length, so equal passages give equal chunks. A
chunk's identifier is its 64-bit hash, and a document becomes its recipe: the
ordered list of identifiers. Distinct chunks are gathered once to verify that
each identifier stands for one content. Documents are then compared by recipe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# At least 1,024 characters up to the end of a sentence; 8,192 at most, or what is left.
CHUNK = r"(?s).{1024,8192}?(?<=[.!?。！？] )|.{1,8192}"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _chunks(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    return rows.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))


def ambiguous_identifiers(chunks: DataFrame) -> DataFrame:
    """Identifiers (``id``) that stand for more than one content in ``chunks`` (id, chunk)."""
    return chunks.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")


def _identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def exact_duplicates(docs: DataFrame, identifier: Callable[[Column], Column] = _identifier) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose normalised texts are equal.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest doc_id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. Exactly one row of a group is kept, also where rows repeat whole. Rows
    without doc_id take part and are kept only if no row of their group has
    one. Further columns are ignored. ``identifier`` turns a chunk into a long.
    """
    recipes = stored(_chunks(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", identifier).alias("recipe")), "recipes")
    chunks = _chunks(docs).select(F.explode("chunks").alias("chunk")).select(identifier(F.col("chunk")).alias("id"), "chunk")
    # An ambiguous identifier is next to impossible. Documents that hold one also compare by digest.
    unsure = (recipes.select("row", F.explode("recipe").alias("id"))
              .join(ambiguous_identifiers(chunks), "id", "left_semi").select("row").distinct()
              .withColumn("unsure", F.lit(True)))
    rows = recipes.join(unsure, "row", "left").withColumn("digest", F.when(F.col("unsure"), F.col("text_sha256")))
    key = ["recipe", F.coalesce("digest", F.lit("")).alias("digest")]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    groups = (rows.select(*key, "doc_id", "row").groupBy("recipe", "digest")
              .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")))
    return (rows.select(*key, "doc_id", "row", "text_sha256").join(groups, ["recipe", "digest"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))
