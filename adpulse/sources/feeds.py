"""Typed views over the landed click and log feeds.

The landed feeds carry redeliveries (identical copies of a message) and
partial records.  The functions here turn them into the typed rows every job
works on.  They use only native expressions and one de-duplicating shuffle,
and accept streaming DataFrames as well as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.scalar import arrival_batch, epoch_day, split_fields

CLICK_FIELDS = ["click_ms", "ip", "user_id", "ad_id", "province", "city"]
CLICK_KEY = ["click_date", "ip", "user_id", "ad_id", "province", "city"]
TOTALS_KEY = ["click_date", "ad_id", "province", "city"]

BATCH_SECONDS = 10

# Copies share their arrival time.  Jobs whose batches close on a watermark
# forget messages after this delay; all others remember every message.
BATCH_DEDUPE_DELAY = "1 minute"

# Rows of a table that one task compares to find copies: a few hundred MB of memory.
ROWS_PER_TASK = 500_000

# The largest distance from 1970 that a timestamp (in microseconds) can hold.
MAX_MS = (2**63 - 1) // 1000


def fits_timestamp(ms: Column | str) -> Column:
    """Whether an epoch-millisecond value can be a timestamp."""
    return (F.col(ms) if isinstance(ms, str) else ms).between(-MAX_MS, MAX_MS)


def drop_copies(df: DataFrame, key: str, time_col: str = "arrival_ts", delay: str | None = None,
                deal_by: list[str] | None = None, rows: int = 0) -> DataFrame:
    """One row per ``key``, for feeds whose rows with equal ``key`` are copies.

    On a table this is a hash ``distinct`` over the (projected) columns:
    copies are identical, so it keeps exactly one row per key.  Rows are dealt
    out by ``deal_by`` (default: the key) and compared only then: few are
    copies, so a task that compared all rows it reads would fill its memory
    and drop hardly any.  Later steps keyed by these columns need no shuffle.
    ``rows``, the size of a large table, adds tasks so that none compares more
    than about ``ROWS_PER_TASK``.

    A stream remembers every key, so a row counts however late it lands.  With
    ``delay``, a watermark on ``time_col`` bounds that state, and rows behind
    it are dropped.
    """
    if df.isStreaming and delay:
        return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([key])
    if df.isStreaming:
        return df.dropDuplicates([key])
    # Given a number, Spark doesn't merge partitions, each of which must fit into a task's memory.
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, *(deal_by or [key])).distinct()


def click_events(feed: DataFrame, keep: list[str] | None = None,
                 with_batch: bool = False, dedupe: bool = True, micro_batch: bool = False) -> DataFrame:
    """Valid clicks of the ad-click feed, one per message id.

    A click needs all of click_ms, ip, user_id, ad_id, province and city, and
    a time that a timestamp can hold;
    text is kept exactly as received.  ``ts`` is the click instant and
    ``click_date`` its UTC date.  ``with_batch`` adds ``batch_start``, the
    10-second arrival interval the record was delivered in.  ``keep`` limits
    the output columns so the scan reads only what a job needs.  A table's
    rows are counted first, which for Parquet reads only the file footers, to
    drop copies in enough tasks; a ``micro_batch`` is small and not counted.
    """
    cond = None
    for c in CLICK_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    clicks = feed.where(cond & fits_timestamp("click_ms"))
    cols = {
        "msg_id": F.col("msg_id"),
        "ts": F.timestamp_millis(F.col("click_ms")),
        "click_date": epoch_day("click_ms"),
        "click_ms": F.col("click_ms"),
        "ip": F.col("ip"),
        "user_id": F.col("user_id"),
        "ad_id": F.col("ad_id"),
        "province": F.col("province"),
        "city": F.col("city"),
    }
    if with_batch:
        cols["batch_start"] = arrival_batch("arrival_ts", BATCH_SECONDS)
        cols["arrival_ts"] = F.col("arrival_ts")
    if feed.isStreaming:
        cols["arrival_ts"] = F.col("arrival_ts")
    names = keep or list(cols)
    if "msg_id" not in names:
        names = ["msg_id", *names]
    if feed.isStreaming and "arrival_ts" not in names:
        names = [*names, "arrival_ts"]
    out = clicks.select(*[cols[n].alias(n) for n in names])
    # Copies of one message are identical rows, so keeping one per msg_id
    # keeps exactly the delivered clicks.
    # They share batch and user too, by which jobs on batches count.
    deal_by = ["batch_start", "user_id"] if {"batch_start", "user_id"} <= {*names} else None
    if not dedupe:
        return out
    rows = 0 if feed.isStreaming or micro_batch else feed.count()
    return drop_copies(out, "msg_id", deal_by=deal_by, rows=rows)


def ad_click_line(feed: DataFrame) -> Column:
    """The wire text of a feed row: fields joined by tabs, null as empty."""
    return F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CLICK_FIELDS]
    )


_WHOLE = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _whole_number(field: Column, data_type: str) -> Column:
    """Parse an optionally signed whole number, null when it does not fit."""
    return F.when(field.rlike(_WHOLE), field.try_cast(data_type))


def flag_ad_click_lines(lines: DataFrame, line_col: str = "line",
                        carry: list[str] | None = None) -> DataFrame:
    """Parsed fields of tab-separated ad-click lines plus a ``valid`` flag.

    A valid line has exactly six fields once trailing empty fields are
    dropped: epoch ms, ip, user id, ad id, province and city; the numbers are
    whole and fit their types and the texts are non-empty.
    """
    carry = carry or []
    f = split_fields(line_col, "\t")
    parsed = lines.select(
        *carry,
        F.col(line_col).alias("raw"),
        F.size(f).alias("n_fields"),
        _whole_number(F.get(f, 0), "long").alias("click_ms"),
        F.get(f, 1).alias("ip"),
        _whole_number(F.get(f, 2), "long").alias("user_id"),
        _whole_number(F.get(f, 3), "int").alias("ad_id"),
        F.get(f, 4).alias("province"),
        F.get(f, 5).alias("city"),
    )
    valid = (
        (F.col("n_fields") == 6)
        & fits_timestamp("click_ms")
        & F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
        & (F.col("ip") != "")
        & (F.col("province") != "")
        & (F.col("city") != "")
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_ad_clicks(lines: DataFrame, line_col: str = "line",
                    carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse tab-separated ad-click lines (see :func:`flag_ad_click_lines`).

    Returns ``(clicks, quarantine)``: typed clicks with ``ts`` and
    ``click_date``, and the invalid lines with their raw text.  ``carry``
    columns (such as a message id) are passed through to both.
    """
    carry = carry or []
    flagged = flag_ad_click_lines(lines, line_col, carry)
    clicks = flagged.where("valid").select(
        *carry,
        F.timestamp_millis("click_ms").alias("ts"),
        epoch_day("click_ms").alias("click_date"),
        "ip", "user_id", "ad_id", "province", "city",
    )
    quarantine = flagged.where(~F.col("valid")).select(*carry, "raw")
    return clicks, quarantine


def line_counts(flagged: DataFrame) -> DataFrame:
    """One row with the number of ``valid`` and ``invalid`` flagged lines,
    counted in one pass."""
    return flagged.agg(
        F.count_if(F.col("valid")).alias("valid"), F.count_if(~F.col("valid")).alias("invalid")
    )


USER_LOG_COLUMNS = ["log_offset", "log_date", "ts", "user_id", "page_id", "channel", "action"]


def flag_user_log_lines(lines: DataFrame, value_col: str = "value",
                        carry: list[str] | None = None) -> DataFrame:
    """Parsed fields of user-log lines plus a ``valid`` flag.

    Lines look like ``date TAB ms TAB user TAB page TAB channel TAB action
    TAB``.  Trailing empty fields are dropped, so a missing final tab is
    accepted.  A valid line has six fields, a ``yyyy-MM-dd`` date, whole
    numbers fitting bigint for the time and user and fitting int for the
    page.  Null lines are invalid.
    """
    carry = carry or []
    f = split_fields(value_col, "\t")
    date_text = F.get(f, 0)
    parsed = lines.select(
        *carry,
        F.col(value_col).alias("raw"),
        F.size(f).alias("n_fields"),
        F.when(date_text.rlike(_DATE), F.try_to_date(date_text, "yyyy-MM-dd")).alias("log_date"),
        _whole_number(F.get(f, 1), "long").alias("ms"),
        _whole_number(F.get(f, 2), "long").alias("user_id"),
        _whole_number(F.get(f, 3), "int").alias("page_id"),
        F.get(f, 4).alias("channel"),
        F.get(f, 5).alias("action"),
    )
    valid = (
        (F.col("n_fields") == 6)
        & F.col("log_date").isNotNull()
        & fits_timestamp("ms")
        & F.col("user_id").isNotNull()
        & F.col("page_id").isNotNull()
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_user_log(lines: DataFrame, value_col: str = "value",
                   carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse user-log lines into typed rows (see :func:`flag_user_log_lines`).

    Channel and action are kept as sent.  Returns ``(rows, quarantine)``;
    ``carry`` columns (such as the offset) go to both.  Works on streams too.
    """
    carry = carry or []
    flagged = flag_user_log_lines(lines, value_col, carry)
    rows = flagged.where("valid").select(
        *carry, "log_date", F.timestamp_millis("ms").alias("ts"),
        "user_id", "page_id", "channel", "action",
    )
    quarantine = flagged.where(~F.col("valid")).select(*carry, "raw")
    return rows, quarantine


def distinct_log_lines(log: DataFrame, delay: str | None = None) -> DataFrame:
    """One row per log offset: redeliveries are identical copies."""
    return drop_copies(log, "log_offset", delay=delay, rows=0 if log.isStreaming else log.count())
