"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns what the next one reads.
``run`` writes each result to the shared folder, so a lost executor or a failed
stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.language_id import UNKNOWN, predict_languages, train_language_model
from quotestar.llm.line_dedup import remove_boilerplate
from quotestar.llm.mixing import mix_sources
from quotestar.llm.ngram_join import similar_documents
from quotestar.llm.packing import pack_documents
from quotestar.llm.storage import stored
from quotestar.sources.tables import read_table

# Documents whose language is less certain than this go.
LEAST_CERTAINTY = 0.3
# Rows handed to a Python worker at a time. Each row holds a whole text, and the
# executor and its workers keep several batches in memory.
TEXTS_PER_BATCH = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Set the session to batches of at most ``TEXTS_PER_BATCH`` rows; a smaller setting stays."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told; all of them if none is labelled with one."""
    limit_batches(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = predict_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources share; documents of nothing else go."""
    return remove_boilerplate(docs, drop_emptied=True).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    Rows have keys of their own here, as ids may be missing or repeated.
    """
    limit_batches(spark)
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")
    groups = similar_documents(rows.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id")
            .agg(F.min(order)["row_key"].alias("row_key")))
    copies = groups.join(kept, "row_key", "left_anti").select("row_key")
    return rows.join(copies, "row_key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources weigh less."""
    return mix_sources(docs, copy=None)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_boilerplate_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
