"""The star-schema warehouse: a raw CSV zone, a stage, two dimensions and a fact,
as Parquet (and CSV) folders under one root.

Loads are idempotent by default (``mode="replace"``): the stage and fact
partitions of the loaded dates are overwritten, so a rerun leaves the same
rows. Each row is then written once to the stage and once to the fact; later
steps read the partitions just written. ``mode="append"`` keeps the append-only
behaviour of a plain insert-and-forget loader, where a rerun duplicates rows.

A write that fails leaves its table as it was. Rows that a load cannot take fail
its first write, so such a load changes nothing. Dimensions are insert-only and
are always written before the fact, so rerunning repairs a crash between writes. One writer per warehouse: reading the highest key and
appending new keys is not a transaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.operators.dimensions import new_assets, new_dates
from quotestar.operators.facts import resolve_keys, unresolved
from quotestar.schemas import (ASSET_COLUMNS, ASSET_SCHEMA, DATE_COLUMNS, DATE_SCHEMA,
                               FACT_COLUMNS, FACT_SCHEMA, REQUIRED, STAGE_COLUMNS, STAGE_SCHEMA)
from quotestar.session import freeze
from quotestar.sources.csvfiles import read_snapshot_csv, write_snapshot_csv
from quotestar.sources.writes import replace_dates, write_partitions

SCHEMAS = {"stage": STAGE_SCHEMA, "asset_dim": ASSET_SCHEMA, "date_dim": DATE_SCHEMA,
           "fact": FACT_SCHEMA}
PARTITIONED = {"stage": "snapshot_date", "fact": "snapshot_date"}


def require(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail the write on the first null in a required column (checked while writing)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.raise_error(
            F.lit(f"null {c} in a row for {table}")).cast(df.schema[c].dataType)))
    return out


class Warehouse:
    """A warehouse under ``root`` (a folder the whole cluster can reach)."""

    def __init__(self, spark: SparkSession, root: str, now: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.now = now if now is not None else F.current_timestamp()

    # -- tables ------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw"

    def create(self) -> None:
        """Create the four tables if absent (an empty folder with a schema)."""
        for name, schema in SCHEMAS.items():
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("ignore")
            if name in PARTITIONED:
                writer = writer.partitionBy(PARTITIONED[name])
            writer.parquet(self.path(name))

    def read(self, table: str) -> DataFrame:
        """A table as a DataFrame; a table never written to reads as empty."""
        schema = SCHEMAS[table]
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            df = self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def stage_rows(self, start=None, end=None) -> DataFrame:
        """Staged rows, optionally of a date range; only those partitions are read."""
        df = self.read("stage")
        if start is not None:
            df = df.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col("snapshot_date") <= F.lit(end).cast("date"))
        return df

    def _append(self, table: str, rows: DataFrame) -> None:
        if table in PARTITIONED:
            write_partitions(rows, self.path(table), PARTITIONED[table], mode="append")
        else:
            rows.write.mode("append").parquet(self.path(table))

    def replace_dates(self, table: str, rows: DataFrame, dates: Collection[dt.date] = ()) -> DataFrame:
        """Overwrite the date partitions that ``rows`` or ``dates`` name; dates without rows become empty.

        Returns the rows written, read from their partitions.
        """
        filled = replace_dates(rows, self.path(table), PARTITIONED[table], dates)
        day = F.col(PARTITIONED[table])
        written = day.isin(sorted(filled - {None}))
        return self.read(table).where(written | day.isNull() if None in filled else written)

    def seed(self, assets: DataFrame | None = None, dates: DataFrame | None = None,
             fact: DataFrame | None = None) -> None:
        """Start from existing warehouse state (appends the given rows as they are).

        A null in a required column fails the write.
        """
        for table, rows in (("asset_dim", assets), ("date_dim", dates), ("fact", fact)):
            if rows is not None:
                self._append(table, require(rows.select(*SCHEMAS[table].fieldNames()), REQUIRED[table], table))

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a side table of the warehouse (quarantine, rejects, gaps)."""
        rows.write.mode("append").parquet(f"{self.root}/reports/{name}")
        return rows

    # -- raw zone ----------------------------------------------------------
    def land(self, snapshot: DataFrame) -> None:
        """Write each snapshot date as one headed CSV; a date reuses its path."""
        write_snapshot_csv(snapshot, self.raw_root)

    def read_raw(self, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """The landed CSV rows, of all dates or only of ``dates``."""
        return read_snapshot_csv(self.spark, self.raw_root, dates=dates)

    # -- loads -------------------------------------------------------------
    def _write(self, table: str, rows: DataFrame, mode: str, dates: Collection[dt.date] = ()) -> DataFrame:
        """Write dated rows and return them: read back if they replace their dates, else as given."""
        if mode == "replace":
            return self.replace_dates(table, rows, dates)
        if mode != "append":
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
        self._append(table, rows)
        return rows

    def stage(self, rows: DataFrame, mode: str = "replace", dates: Collection[dt.date] = ()) -> DataFrame:
        """Write rows to the stage: replace their dates (and ``dates``), or append. Returns the staged rows.

        The stage takes rows as they landed, also those without a date.
        """
        return self._write("stage", rows.select(*STAGE_COLUMNS), mode, dates)

    def upsert_assets(self, stage: DataFrame, variants: str = "first") -> DataFrame:
        """Append assets of ``stage`` unknown to the asset dimension; return them."""
        new = freeze(new_assets(stage, self.read("asset_dim"), variants))
        out = require(new, REQUIRED["asset_dim"], "asset_dim").withColumn("insert_ts", self.now)
        self._append("asset_dim", out.select(*ASSET_SCHEMA.fieldNames()))
        return new

    def upsert_dates(self, stage: DataFrame) -> DataFrame:
        """Append dates of ``stage`` unknown to the date dimension; return them."""
        new = freeze(new_dates(stage, self.read("date_dim")))
        out = require(new, REQUIRED["date_dim"], "date_dim").withColumn("insert_ts", self.now)
        self._append("date_dim", out.select(*DATE_SCHEMA.fieldNames()))
        return new

    def fact_rows(self, stage: DataFrame) -> DataFrame:
        return resolve_keys(stage, self.read("asset_dim"), self.read("date_dim"))

    def unresolved(self, stage: DataFrame) -> DataFrame:
        return unresolved(stage, self.read("asset_dim"), self.read("date_dim"))

    def load_facts(self, stage: DataFrame, mode: str = "replace", dates: Collection[dt.date] = ()) -> DataFrame:
        """Write the fact rows of ``stage`` (dimensions must already hold its keys).

        In replace mode, dates of ``dates`` without rows become empty. Returns the
        rows written, without their insert time; read them before the next load
        replaces their dates.
        """
        rows = require(self.fact_rows(stage), REQUIRED["fact"], "fact").withColumn("insert_ts", self.now)
        return self._write("fact", rows.select(*FACT_SCHEMA.fieldNames()), mode, dates).select(*FACT_COLUMNS)

    def load(self, snapshot: DataFrame, mode: str = "replace", variants: str = "first",
             land: bool = False, dates: Collection[dt.date] = ()) -> DataFrame:
        """Load snapshot rows of any set of dates: stage, (land,) dimensions, fact.

        In replace mode, dates of ``dates`` without rows become empty.

        Rows without a coin_id must be set aside by the caller; they are
        rejected here. Returns the fact rows written for the loaded dates, as
        ``load_facts`` does. Appended rows cannot be told from those staged
        earlier, so they alone are frozen before they are staged.
        """
        rows = require(snapshot.select(*STAGE_COLUMNS), ["coin_id"], "stage")
        rows = self.stage(freeze(rows) if mode == "append" else rows, mode, dates)
        if land:
            self.land(rows)
        self.upsert_assets(rows, variants)
        self.upsert_dates(rows)
        return self.load_facts(rows, mode, dates)

    def load_date(self, run_date: dt.date | str | None = None) -> DataFrame:
        """Load one date (the latest by default) from a stage that holds many.

        Both dimensions are extended from the whole stage first. Then only that
        date's fact partition is replaced. Returns its fact rows.
        """
        stage = self.read("stage")
        wanted = F.max("snapshot_date") if run_date is None else F.first(F.lit(run_date).cast("date"))
        day = stage.agg(wanted.alias("day")).first()["day"]
        if day is None:
            return self.facts([])
        self.upsert_assets(stage)
        self.upsert_dates(stage)
        return self.load_facts(self.stage_rows(day, day), dates=[day])

    def facts(self, dates: list | None = None) -> DataFrame:
        """Fact rows (without insert time), optionally of the given dates only."""
        f = self.read("fact")
        if dates is not None:
            f = f.where(F.col("snapshot_date").isin(dates)) if dates else f.limit(0)
        return f.select(*FACT_COLUMNS)

    def replay(self, snapshot: DataFrame, mode: str = "replace", variants: str = "first") -> list:
        """Load the snapshot one date at a time in date order, as daily runs would.

        Dates whose fact partition already exists are skipped, so a replay
        interrupted part-way resumes at the first date it had not finished.
        Returns the dates loaded by this call.
        """
        done = {r["snapshot_date"] for r in self.read("fact").select("snapshot_date").distinct().collect()}
        todo = sorted(r["snapshot_date"] for r in snapshot.select("snapshot_date").distinct().collect())
        loaded = []
        for day in todo:
            if day in done:
                continue
            self.load(snapshot.where(F.col("snapshot_date") == F.lit(day)), mode, variants)
            loaded.append(day)
        return loaded

    def assets(self) -> DataFrame:
        return self.read("asset_dim").select(*ASSET_COLUMNS)

    def dates(self) -> DataFrame:
        return self.read("date_dim").select(*DATE_COLUMNS)


__all__ = ["Warehouse", "require"]
