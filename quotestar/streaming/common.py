"""Stream sources and batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestar.sources.writes import write_partitions

# Files one micro-batch takes at most; the rest follow in the next batches.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    New files or folders matching ``name*.parquet`` are picked up as they
    arrive; the schema is taken from those already there.
    """
    pattern = f"{folder}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    return reader.option("maxFilesPerTrigger", max_files).parquet(pattern)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id``; a replay overwrites them."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if partitions:
        write_partitions(out, path, *partitions, "batch_id")
    else:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def touched(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in one micro-batch (a short list)."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch-keyed sink as a table; a sink that never received rows is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
