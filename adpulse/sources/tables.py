"""Loading the stored Parquet tables.

Tables are read lazily with ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
