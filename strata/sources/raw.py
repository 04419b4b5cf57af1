"""Readers for the raw landing tables and the bronze audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import RAW_TABLES


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    Parquet tables live at ``<folder>/<name>.parquet``; CSV tables at
    ``<folder>/<name>.csv`` (a file or a folder of part files) with a header row.
    Only the declared columns are read, so Parquet scans prune everything else.
    """
    schema = schema or RAW_TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    if fmt == "csv":
        return read_csv(spark, f"{folder}/{name}.csv", schema)
    raise ValueError(f"unsupported raw format {fmt!r}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_value: str = "",
    line_breaks: bool = True,
    bad_records: str | None = None,
) -> DataFrame:
    """A CSV file or folder with a header, typed by ``schema`` rather than inferred.

    ``escape='"'`` makes doubled quotes inside quoted fields round-trip, so a
    product name holding both a comma and a quote is not split in two. Values
    that do not fit their declared type become NULL instead of failing the load.
    Outer spaces are kept: they are part of the raw text. ``null_value`` is the
    field text read as NULL (empty by default; pick another marker to tell
    NULL from empty text).

    Quoted fields may hold line breaks, so a file is read by one task. Switch
    ``line_breaks`` off for very large files that are known to have none.
    ``bad_records`` names a column for the text of records in which some value did
    not fit its type; it is NULL for all others.
    """
    if bad_records is not None:
        schema = T.StructType([*schema, T.StructField(bad_records, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("nullValue", null_value)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks)
        .option("columnNameOfCorruptRecord", bad_records or "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write ``df`` as CSV with a header in the form ``read_csv`` reads back."""
    (
        df.write.mode("overwrite")
        .option("nullValue", null_value)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def load_time(at: dt.datetime | None = None) -> Column:
    """The load time stamped on every row of one load.

    ``current_timestamp()`` is fixed once per query, so every row of a load
    gets the same value; callers may pass an explicit time to make a run
    reproducible.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast(T.TimestampType())


def with_audit_columns(
    df: DataFrame, source_file: Column | str, loaded_at: Column | None = None
) -> DataFrame:
    """Stamp rows with ``ingestion_timestamp`` and ``source_file_name``.

    ``source_file`` is a column (for tables that carry their own file name, or
    ``_metadata.file_name`` for files read from disk) or a constant name.
    """
    file_col = source_file if isinstance(source_file, Column) else F.lit(source_file)
    return df.withColumns(
        {
            "ingestion_timestamp": loaded_at if loaded_at is not None else load_time(),
            "source_file_name": file_col.cast(T.StringType()),
        }
    )


def source_file_of(df: DataFrame, table_name: str) -> Column:
    """The file a raw row came from: its ``file_name`` column when the table has
    one, else the table's extract name ``<table>.csv``."""
    if "file_name" in df.columns:
        return F.col("file_name")
    return F.lit(f"{table_name}.csv")
