"""Jobs over a folder of tables: documents, embeddings, labels and conversations.

Each takes (spark, folder) and applies one operator of this package to a whole
table. Where an operator returns long contents, such as token ids, a job returns
their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm.alignment import align_tokens, with_link_support
from quotestar.llm.chat import render_conversations
from quotestar.llm.exact_dedup import exact_duplicates
from quotestar.llm.language_id import predict_languages, train_language_model
from quotestar.llm.line_dedup import remove_boilerplate
from quotestar.llm.mixing import mix_sources
from quotestar.llm.ngram_join import similar_documents
from quotestar.llm.packing import pack_documents
from quotestar.llm.passages import remove_repeated_passages
from quotestar.llm.personal_data import FIXED_KINDS, find_personal_data
from quotestar.llm.toxicity import score_toxicity, train_toxicity_model
from quotestar.llm.vector_search import exact_top_k
from quotestar.llm.whitening import in_steps, whiten
from quotestar.sources.tables import read_table


def held_out() -> Column:
    """True for about a fifth of the documents and those without an id, which classifiers never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every logged conversation that begins no longer one."""
    return render_conversations(read_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _finite() -> Column:
    return F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, in units of 1/64 per component."""
    rows = read_table(spark, folder, "embeddings").where(_finite())
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts per fixed kind, a digest of those spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["fixed"])
    return found.select("doc_id", *map(count, FIXED_KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of equal texts and the one that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that many sites share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that large sources weigh less."""
    return mix_sources(read_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group that links of near copies join."""
    return similar_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity_model(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, with a digest of their groups."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds, as a digest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened principal components of every finite embedding, in steps of 1/64."""
    rows = read_table(spark, folder, "embeddings").where(_finite())
    return whiten(rows.select("vec_id", in_steps(F.col("embedding")).alias("vector")))
