"""Jobs for teams that work in SQL: a star loaded by inserts, and raw CSV files as a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.selection import arg_max
from quotestar.operators.dimensions import new_assets, new_dates
from quotestar.plans.catalog import publish
from quotestar.plans.loads import existing_warehouse, stage_of_quotes
from quotestar.schemas import FACT_COLUMNS, REQUIRED, STAGE_COLUMNS
from quotestar.session import fresh_dir, freeze
from quotestar.sources import csvfiles
from quotestar.sources.tables import quotes, snapshot_files
from quotestar.warehouse import require

INSERT_FACTS = """
INSERT INTO {namespace}.crypto_market_snapshot_fact ({columns})
SELECT /*+ REBALANCE(snapshot_date) */ {columns}
FROM (SELECT s.*, a.asset_key, d.date_key
      FROM {namespace}.crypto_raw_stage s
      JOIN {namespace}.crypto_asset_dim a ON a.coin_id = s.coin_id
      JOIN {namespace}.date_dim d ON d.date = s.snapshot_date)
"""


def _insert(rows: DataFrame, table: str, required: list[str]) -> None:
    """Insert ``rows`` by their column names; columns they lack take their defaults."""
    columns = ", ".join(rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}",
                          rows=require(rows, required, table))


def load_star(spark: SparkSession, namespace: str) -> DataFrame:
    """Load everything staged in ``namespace`` into its star; returns the new assets.

    New assets and dates are inserted first, then a fact row for each staged row
    and pair of keys. Rows already there stay as they are.
    """
    stage = spark.table(f"{namespace}.crypto_raw_stage")
    assets = freeze(new_assets(stage, spark.table(f"{namespace}.crypto_asset_dim")))
    dates = freeze(new_dates(stage, spark.table(f"{namespace}.date_dim")))
    _insert(assets, f"{namespace}.crypto_asset_dim", REQUIRED["asset_dim"])
    _insert(dates, f"{namespace}.date_dim", REQUIRED["date_dim"])
    spark.sql(INSERT_FACTS.format(namespace=namespace, columns=", ".join(FACT_COLUMNS)))
    return assets


def sql_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged quotes by SQL inserts and count each date's fact rows, old and new."""
    wh = existing_warehouse(spark, folder, "sql-star", fact=True)
    wh.stage(stage_of_quotes(quotes(spark, folder)))
    namespace = f"star_load_{uuid.uuid4().hex[:12]}"
    publish(wh, namespace)
    fact = f"{namespace}.crypto_market_snapshot_fact"
    before = freeze(spark.table(fact).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("existing_rows")))
    start = spark.sql("SELECT current_timestamp()").first()[0]
    assets = load_star(spark, namespace).select("asset_key", F.lit(True).alias("_new"))
    end = spark.sql("SELECT current_timestamp()").first()[0]
    after = spark.table(fact).join(assets, "asset_key", "left").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_new").alias("new_asset_rows"),
        F.count(F.when(F.col("insert_ts").between(start, end), 1)).alias("stamped_rows"))
    existing = F.coalesce("existing_rows", F.lit(0)).cast("long")
    return after.join(before, "snapshot_date", "left").select(
        "snapshot_date", existing.alias("existing_rows"), (F.col("_rows") - existing).alias("inserted_rows"),
        "new_asset_rows", "stamped_rows")


# The records of all valid files under a folder, read where they lie. Splitting and checks
# equal those of ``sources.csvfiles``. Spark lists the folder at every query, so new
# files count at once, and a filter on ``dt`` reads that date's files only.
RAW_RECORDS = """
CREATE OR REPLACE VIEW {name} AS
WITH files AS (
  SELECT file AS path, dt, regexp_replace(CAST(content AS STRING), '^\\uFEFF', '') AS text FROM binaryFile.`{root}`),
split AS (
  SELECT path, dt, text, transform(
    filter(regexp_extract_all(text, r'{record}', 1), r -> r <> ''),
    r -> transform(regexp_extract_all(concat(',', r), r',({field})', 1), f -> nullif(
      if(startswith(f, '"') AND f RLIKE r'^{quoted}\\z', replace(substr(f, 2, length(f) - 2), '""', '"'), f), ''))) AS records
  FROM files),
valid AS (
  SELECT path, dt, slice(records, 2, greatest(size(records) - 1, 0)) AS records FROM split
  WHERE get(records, 0) = array({header}) AND text RLIKE r'{well_formed}'
    AND forall(slice(records, 2, greatest(size(records) - 1, 0)), r -> size(r) = {width} AND r[0] IS NOT NULL
      AND forall(slice(r, 4, 4), x -> x IS NULL OR x RLIKE r'{number}')
      AND (r[7] IS NULL OR r[7] RLIKE r'{integer}' AND try_cast(r[7] AS BIGINT) IS NOT NULL)
      AND (r[8] IS NULL OR r[8] RLIKE r'{date}' AND try_to_date(r[8], 'yyyy-MM-dd') IS NOT NULL)))
SELECT path, dt, r[0] AS coin_id, r[1] AS symbol, r[2] AS name, CAST(r[3] AS DOUBLE) AS price_usd,
  CAST(r[4] AS DOUBLE) AS price_change_percentage_24h, CAST(r[5] AS DOUBLE) AS market_cap_usd,
  CAST(r[6] AS DOUBLE) AS volume_24h_usd, CAST(r[7] AS BIGINT) AS market_cap_rank, CAST(r[8] AS DATE) AS snapshot_date
FROM (SELECT path, dt, explode(records) AS r FROM valid)
"""


def publish_raw_files(spark: SparkSession, root: str, name: str) -> None:
    """Create the SQL view ``name`` over the CSV files below ``root`` (``dt=<date>/file=<path>/``)."""
    spark.sql(RAW_RECORDS.format(
        name=name, root=root, record=csvfiles.RECORD, field=csvfiles.FIELD, quoted=csvfiles.QUOTED_FIELD,
        well_formed=csvfiles.WELL_FORMED, number=csvfiles.NUMBER_PATTERN, integer=csvfiles.INTEGER_PATTERN,
        date=csvfiles.DATE_PATTERN, width=len(STAGE_COLUMNS), header=", ".join(f"'{c}'" for c in STAGE_COLUMNS)))


def land_files(files: DataFrame, root: str) -> None:
    """Write each path's latest copy as a file of its own; it replaces the one landed before."""
    latest = arg_max(files, ["path"], ["landed_at", "file_id"], ["path", "dt", "content"])
    (latest.select("dt", F.col("path").alias("file"), "content").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "file").text(root))


def raw_csv_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed CSV files as a SQL table and read all its records by name."""
    root, namespace = fresh_dir(spark, "raw-files"), f"raw_zone_{uuid.uuid4().hex[:12]}"
    land_files(snapshot_files(spark, folder), root)
    spark.sql(f"CREATE DATABASE {namespace}")
    publish_raw_files(spark, root, f"{namespace}.crypto_raw_csv")
    return spark.table(f"{namespace}.crypto_raw_csv")
