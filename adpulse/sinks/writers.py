"""Writers for text files, console previews and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, sep: str = ",", files: int | None = None,
               mode: str = "errorifexists") -> None:
    """One line per row, fields joined by ``sep`` (null as empty).

    By default every task writes its own part file in parallel.  ``files``
    asks for that many files; ``files=1`` funnels all rows through one task
    and is meant for small results.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode(mode).text(path)


def preview(df: DataFrame, n: int = 10, truncate: bool = False):
    """Show the first ``n`` rows; for a stream, start a console sink that
    prints up to ``n`` rows of every batch and return the query."""
    if df.isStreaming:
        return (
            df.writeStream.format("console").option("numRows", n).option("truncate", truncate)
            .outputMode("append").start()
        )
    df.show(n, truncate=truncate)
    return None


def write_kafka(df: DataFrame, brokers: str | list[str], topic: str, stream: bool = False,
                checkpoint: str | None = None):
    """Publish ``msg_key``/``value`` rows to a topic, acknowledged by all replicas.

    Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    out = df.select(F.col("msg_key").alias("key"), F.col("value"))
    if stream:
        writer = (
            out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("kafka.acks", "all")
        )
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    (
        out.write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("kafka.acks", "all").save()
    )
    return None


def encode_user_log(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Parsed user-log rows as messages: a fresh random UUID key and the wire
    line ``date TAB ms TAB user TAB page TAB channel TAB action TAB``.
    ``carry`` columns are kept beside the message."""
    fields = [
        F.date_format("log_date", "yyyy-MM-dd"),
        F.unix_millis("ts").cast("string"),
        F.col("user_id").cast("string"),
        F.col("page_id").cast("string"),
        F.col("channel"),
        F.col("action"),
    ]
    value = F.concat(*[F.concat(F.coalesce(f, F.lit("")), F.lit("\t")) for f in fields])
    return rows.select(*(carry or []), F.expr("uuid()").alias("msg_key"), value.alias("value"))
