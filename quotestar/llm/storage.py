"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotestar.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    What follows no longer recomputes ``df``, and any executor can read it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
