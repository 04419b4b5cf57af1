"""Whole CSV files held as text, one row per file, split into typed records.

Quoted fields may hold commas, line breaks and doubled quotes. A record is
never dropped for a malformed value: the value reads as NULL and is listed in
``bad_values``. Everything is a column expression; the largest unit one task
holds is one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTED = r'"(?:[^"]++|"")*+"'
# A field is quoted only if it starts with a quote that is closed; other quotes are text.
_FIELD = rf'(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)'
# A record: fields up to a line break outside quotes. Blank lines hold none.
RECORD = rf'(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
# A field with the comma before it; records are given a leading comma.
FIELD = rf',({_FIELD})'
INTEGER = r"\A-?[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _fields(record: Column) -> Column:
    """The texts of a record's fields, quotes undone; empty fields are NULL."""

    def plain(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
        text = F.when(field.startswith('"') & field.endswith('"') & (F.char_length(field) > 1), inner).otherwise(field)
        return F.when(text != "", text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), plain)


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record after each file's header: the file's other columns,
    ``header`` (column names) and ``fields`` (texts in the same order)."""
    records = F.regexp_extract_all(F.col(content), F.lit(RECORD), F.lit(0))
    split = files.withColumn("_records", records).filter(F.size("_records") > 1)
    others = [c for c in files.columns if c != content]
    return split.select(
        *others,
        _fields(F.col("_records")[0]).alias("header"),
        F.explode(F.slice("_records", F.lit(2), F.size("_records") - 1)).alias("_record"),
    ).select(*others, "header", _fields(F.col("_record")).alias("fields"))


def _number(text: Column, kind: T.DataType) -> Column:
    """``text`` as a number of type ``kind``; NULL when malformed or too large."""
    if isinstance(kind, T.DoubleType):
        value = text.try_cast(kind)
        return F.when(text.rlike(DECIMAL) & (F.abs(value) < float("inf")), value)
    return F.when(text.rlike(INTEGER), text.try_cast(kind))


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """``records`` (see ``csv_records``) with one column per text or number field
    of ``schema``, found by header name, and ``bad_values``: the malformed
    numbers as ``column=text``, in header order."""
    columns = {}
    for field in schema:
        place = F.array_position("header", field.name)
        text = F.when(place > 0, F.get("fields", (place - 1).cast("int")))
        if isinstance(field.dataType, T.StringType):
            columns[field.name] = text
        elif isinstance(field.dataType, T.NumericType):
            columns[field.name] = _number(text, field.dataType)
    numbers = [f for f in schema if isinstance(f.dataType, T.NumericType)]

    def complaint(pair: Column) -> Column:
        text = pair["fields"]
        wrong = [
            (pair["header"] == f.name) & text.isNotNull() & _number(text, f.dataType).isNull() for f in numbers
        ]
        return F.when(F.greatest(F.lit(False), F.lit(False), *wrong), F.concat(pair["header"], F.lit("="), text))

    bad_values = F.array_compact(F.transform(F.arrays_zip("header", "fields"), complaint))
    others = [c for c in records.columns if c not in ("header", "fields")]
    return records.select(*others, *[c.alias(n) for n, c in columns.items()], bad_values.alias("bad_values"))
