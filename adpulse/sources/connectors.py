"""Readers for external systems: message topics, sockets, JDBC tables and
local collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, brokers: str | list[str], topics: str | list[str],
               starting_offsets: str = "earliest", stream: bool = True, **options: str) -> DataFrame:
    """Messages of Kafka topics as ``msg_key`` and ``value`` strings (UTF-8).

    As a stream, offsets are tracked in the query's checkpoint, so a
    restarted query resumes after the last committed batch without loss or
    repeats.  Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value")
    )


def read_socket(spark: SparkSession, host: str, port: int = 9999) -> DataFrame:
    """A stream of text lines from a socket, in column ``value`` (tests only:
    the socket source keeps no offsets and cannot replay)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_by: str | None = None, parts: int = 8) -> DataFrame:
    """A database table, read afresh every time the DataFrame is evaluated.

    Inside ``foreachBatch`` this loads the current contents for each batch.
    With ``split_by``, a column of numbers, dates or timestamps, up to ``parts``
    tasks each read one range of it; rows where it is null are read too.
    """
    if split_by:
        name = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(split_by)
        query = f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) bounds"
        low, high = spark.read.jdbc(url, query, properties=properties or {}).selectExpr("string(lo)", "string(hi)").first()
        if low is not None:
            ranges = {"partitionColumn": split_by, "lowerBound": low, "upperBound": high, "numPartitions": parts}
            return spark.read.format("jdbc").options(url=url, dbtable=table, **ranges, **(properties or {})).load()
    return spark.read.jdbc(url, table, properties=properties or {})


def from_rows(spark: SparkSession, rows: Iterable, schema: str, partitions: int | None = None) -> DataFrame:
    """A small local collection as a table, optionally spread over partitions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df
