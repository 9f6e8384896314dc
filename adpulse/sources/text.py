"""Readers for delimited text files.

Each reader is ``spark.read.text`` followed by native split, index and cast
expressions: files are split across tasks like any other scan, and the
parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.scalar import split_fields
from adpulse.operators.graph import parse_adjacency_line

POLICIES = ("fail", "drop", "null")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``; a line ends at LF, CRLF or CR."""
    return spark.read.text(path)


def _split(sep: str):
    import re

    return F.split(F.col("value"), re.escape(sep), -1)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   on_error: str = "fail", required: list[str] | tuple = ()) -> DataFrame:
    """Split each line on ``sep`` into the typed fields of ``schema``.

    There is no header and no quoting; fields beyond the schema are ignored
    and missing fields are null.  Empty text is a missing value for
    non-string fields and stays ``''`` for string fields.  A value that is
    present but does not parse is *bad*, and so is a missing field named in
    ``required``.  ``on_error`` says what a bad row does: ``"fail"`` raises,
    ``"drop"`` removes the row and ``"null"`` keeps it with nulls.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = _split(sep)
    cols, flags = [], []
    for k, sf in enumerate(schema.fields):
        field = F.get(parts, k)
        if isinstance(sf.dataType, T.StringType):
            cols.append(field.alias(sf.name))
            if sf.name in required:
                flags.append(field.isNull())
            continue
        present = F.when(field != "", field)
        parsed = present.try_cast(sf.dataType)
        cols.append(parsed.alias(sf.name))
        bad = present.isNotNull() & parsed.isNull()
        if sf.name in required:
            bad = bad | present.isNull()
        flags.append(bad)
    bad_row = F.lit(False)
    for flag in flags:
        bad_row = bad_row | flag
    rows = read_lines(spark, path).select(*cols, bad_row.alias("_bad"))
    if on_error == "fail":
        # The check sits in a filter so that it runs for every row.
        rows = rows.where(
            F.when(F.col("_bad"), F.raise_error(F.lit("malformed record in delimited input")))
            .otherwise(F.lit(True))
        )
    elif on_error == "drop":
        rows = rows.where(~F.col("_bad"))
    return rows.drop("_bad")


def read_named_fields(spark: SparkSession, path: str, names: str | list[str], sep: str = ",") -> DataFrame:
    """Read with an all-string, nullable schema built from field names.

    ``names`` may be one space-separated string, as in
    ``"visitor_id user_name metric url"``.
    """
    if isinstance(names, str):
        names = names.split(" ")
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return read_delimited(spark, path, schema, sep, on_error="null")


def read_vectors(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comma-separated numbers as ``features array<double>`` of any width.

    ``NaN`` reads as NaN; an empty field reads as null.
    """
    parts = _split(sep)
    return read_lines(spark, path).select(
        F.transform(parts, lambda x: F.when(x != "", x).try_cast("double")).alias("features")
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated adjacency lines: the owner, then the friends in order."""
    return read_lines(spark, path).select(*parse_adjacency_line("value"))


CELL_SCHEMA = "i int, j int, value double"


def read_cells(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``i,j,value`` lines as a sparse matrix.

    An empty value is null; a missing or non-numeric ``i`` or ``j`` fails
    the read (``on_error="fail"``) or drops the line (``"drop"``).
    """
    policy = "drop" if on_error == "drop" else "fail"
    return read_delimited(spark, path, CELL_SCHEMA, ",", on_error=policy, required=["i", "j"])


def split_lines(lines: DataFrame, col: str = "value", sep: str = "\t", out: str = "fields") -> DataFrame:
    """Add the fields of each line under the JVM split rule."""
    return lines.withColumn(out, split_fields(col, sep))
