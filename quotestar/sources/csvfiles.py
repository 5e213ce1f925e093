"""Landed snapshot CSV files: tokenising, validation, type inference, typed rows,
and writing and reading the raw zone.

A landed file is one row of ``snapshot_files`` holding the whole text. It is split
into records and fields, validated and typed by Spark expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.schemas import STAGE_COLUMNS, STAGE_SCHEMA

RECORDS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

# Text forms the loader accepts: optionally signed integer; decimal with optional
# fraction and exponent; ISO calendar date.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NUMBER_FIELDS = [3, 4, 5, 6]   # 0-based positions of the double columns
RANK_FIELD = 7
DATE_FIELD = 8


# A field in quotes, which ends where a delimiter follows its closing quote; any other
# field, in which quotes are ordinary text; and a record of such fields.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)'
FIELD = rf"(?:{QUOTED_FIELD}|[^,\r\n]*+)"
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r\n|\r|\n|\z)"

# Text in which no field opens with a quote that it does not close.
_SOUND = rf'(?:{QUOTED_FIELD}|(?!")[^,\r\n]*+)'
WELL_FORMED = rf"^(?:{_SOUND}(?:,{_SOUND})*+(?:\r\n|\r|\n|\z))*+\z"


def without_mark(content: Column) -> Column:
    """``content`` without a leading byte-order mark."""
    return F.regexp_replace(content, "^\ufeff", "")


def csv_records(content: Column) -> Column:
    """Split CSV text into records of fields; an empty field becomes null.

    A leading byte-order mark is dropped and blank lines are skipped. A quote that
    opens no well-formed field is ordinary text, so it costs no record.
    """
    def value(field: Column) -> Column:
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        quoted = field.startswith('"') & field.rlike(rf"^{QUOTED_FIELD}\z")
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    def fields(record: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
        return F.transform(found, value)

    records = F.regexp_extract_all(without_mark(content), F.lit(RECORD), F.lit(1))
    return F.transform(F.filter(records, lambda r: r != ""), fields)


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def is_date(c: Column) -> Column:
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _field(r: Column, i: int) -> Column:
    return F.try_element_at(r, F.lit(i + 1))


def _record_values_ok(r: Column) -> Column:
    ok = F.size(r) == len(STAGE_COLUMNS)
    for i in NUMBER_FIELDS:
        f = _field(r, i)
        ok = ok & (f.isNull() | is_number(f))
    rank = _field(r, RANK_FIELD)
    day = _field(r, DATE_FIELD)
    return ok & (rank.isNull() | is_integer(rank)) & (day.isNull() | is_date(day))


def with_validation(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_header``, ``_records`` (data records), ``data_rows`` and ``problem``.

    ``problem`` is 'header' if the header is not the nine stage columns in
    order, else 'value' if a record does not have nine fields, a quote is not
    closed or a numeric, rank or date field does not parse, else 'coin_id' if a coin_id is empty,
    else null.
    """
    # As the output of a generator, the records are split once, however often they are used.
    df = files.select("*", F.explode(F.array(csv_records(F.col(content)))).alias("_all"))
    header = F.col("_header")
    data = F.when(F.size("_all") > 1, F.slice("_all", 2, F.size("_all") - 1)).otherwise(
        F.array().cast(RECORDS_TYPE))
    df = df.withColumns({"_header": F.try_element_at("_all", F.lit(1)), "_records": data})
    expected = F.array(*[F.lit(c) for c in STAGE_COLUMNS])
    header_ok = F.coalesce(header == expected, F.lit(False))
    values_ok = F.forall("_records", _record_values_ok)
    coin_ok = F.forall("_records", lambda r: _field(r, 0).isNotNull())
    problem = (F.when(F.col("_all").isNull() | ~header_ok, F.lit("header"))
               .when(~values_ok | ~without_mark(F.col(content)).rlike(WELL_FORMED), F.lit("value"))
               .when(~coin_ok, F.lit("coin_id")))
    return (df.withColumn("problem", problem)
            .withColumn("data_rows", F.coalesce(F.size("_records"), F.lit(0)).cast("long"))
            .drop("_all"))


def typed_rows(validated: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One typed stage row per data record of the given (already accepted) copies."""
    exploded = validated.select(*keep, F.explode("_records").alias("_r"))
    r = F.col("_r")
    cols = []
    for i, field in enumerate(STAGE_SCHEMA.fields):
        f = _field(r, i)
        if isinstance(field.dataType, T.DateType):
            cols.append(F.try_to_date(f, "yyyy-MM-dd").alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(f.alias(field.name))
        else:
            cols.append(f.try_cast(field.dataType).alias(field.name))
    return exploded.select(*keep, *cols)


def with_column_types(validated: DataFrame) -> DataFrame:
    """Add ``_columns``: position, name and type of each header column of each copy.

    The type is 'bigint', 'double', 'date' or 'string', the narrowest that every
    non-empty field of the column fits; a column without non-empty fields is
    'string'. Fields are not trimmed, and extra fields beyond the header are
    ignored. Works row by row, no shuffle.
    """
    header = F.coalesce("_header", F.array().cast(T.ArrayType(T.StringType())))

    def narrowest(vals: Column) -> Column:
        return (F.when(F.size(vals) == 0, F.lit("string"))
                .when(F.forall(vals, is_integer), F.lit("bigint"))
                .when(F.forall(vals, is_number), F.lit("double"))
                .when(F.forall(vals, is_date), F.lit("date"))
                .otherwise(F.lit("string")))

    def kind(i: Column) -> Column:
        vals = F.filter(F.transform("_records", lambda r: F.try_element_at(r, i + 1)), lambda v: v.isNotNull())
        return F.transform(F.array(vals), narrowest)[0]  # within the lambda, the values are computed once

    return validated.withColumn("_header", header).withColumn("_columns", F.transform("_header", lambda h, i: F.struct(
        (i + 1).cast("int").alias("position"), h.alias("column_name"), kind(i).alias("inferred_type")))).drop("_header")


def infer_column_types(validated: DataFrame) -> DataFrame:
    """One row per header column of each copy, with the type its fields have."""
    return with_column_types(validated).select("file_id", F.inline("_columns"))


def typed_value(text: Column, kind: str) -> Column:
    """A field as a value of one of the detected types."""
    return F.try_to_date(text, "yyyy-MM-dd") if kind == "date" else text.try_cast(kind)


def detected_values(typed: DataFrame) -> DataFrame:
    """Every field of every data record, in the value column of its column's type."""
    records = typed.select("file_id", "_columns", F.posexplode("_records").alias("_at", "_r"))
    fields = F.transform("_columns", lambda c: F.struct(
        c["position"].alias("position"), c["column_name"].alias("column_name"),
        c["inferred_type"].alias("column_type"), F.try_element_at("_r", c["position"]).alias("_text")))
    rows = records.select("file_id", (F.col("_at") + 1).cast("long").alias("record"), F.inline(fields))
    return rows.select("file_id", "record", "position", "column_name", "column_type", *[
        F.when(F.col("column_type") == kind, typed_value(F.col("_text"), kind)).alias(f"{kind}_value")
        for kind in ("bigint", "double", "date", "string")])


def append_detected_tables(typed: DataFrame, root: str) -> list[str]:
    """Append the records to tables under ``root``, one for each list of column names and types.

    Each table has one typed column per header column. Columns without a name, or
    with one used before, are named by position. Returns the tables' folders.
    """
    keyed = typed.withColumn("_layout", F.sha2(F.to_json("_columns"), 256))
    # One entry for each layout, of which exporters have few however many files they write.
    layouts = keyed.where(F.size("_columns") > 0).select("_layout", "_columns").distinct().collect()
    paths = []
    for layout in layouts:
        columns, seen = [], set()
        for c in layout["_columns"]:
            name = c["column_name"]
            if name is None or name.lower() in seen:
                name = f"column_{c['position']}"
            seen.add(name.lower())
            columns.append(typed_value(_field(F.col("_r"), c["position"] - 1), c["inferred_type"]).alias(name))
        paths.append(f"{root}/{layout['_layout'][:16]}")
        (keyed.where(F.col("_layout") == layout["_layout"]).select(F.explode("_records").alias("_r"))
         .select(*columns).write.mode("append").parquet(paths[-1]))
    return paths


# Options that make Spark's CSV writer and reader agree on every value: RFC 4180
# doubled quotes, spaces kept, an empty string written as an empty field (so it
# reads back as null, like a null), and quoted line breaks read back whole.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST", "enforceSchema": "false",
}


def write_snapshot_csv(rows: DataFrame, root: str, partition: str = "dt") -> None:
    """Write one headed nine-column CSV per snapshot date under ``root/dt=<date>``.

    Rewriting a date replaces its earlier file; other dates stay. ``dt``
    copies the snapshot date so every file keeps all nine columns.
    """
    out = rows.select(*STAGE_COLUMNS).withColumn(partition, F.col("snapshot_date"))
    (out.repartition(partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS)
     .partitionBy(partition).csv(root))


def read_snapshot_csv(spark: SparkSession, root: str, partition: str = "dt",
                      dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Read landed snapshot CSV strictly with the stage schema (raw zone in place).

    A file whose header names other columns or another order is an error. With
    ``dates``, only those dates' folders are read.
    """
    schema = T.StructType(STAGE_SCHEMA.fields + [T.StructField(partition, T.DateType())])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(root)
    if dates is not None:
        rows = rows.where(F.col(partition).isin(list(dates)))
    return rows.select(*STAGE_COLUMNS)
