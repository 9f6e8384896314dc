"""Keyed merges, the versioned table store and JDBC sinks on embedded Derby."""

import uuid

import pytest
from pyspark.sql import functions as F

from adpulse.operators import merge
from adpulse.sinks import jdbc
from adpulse.sinks.store import TableStore
from adpulse.sinks.writers import write_text
from adpulse.sources.connectors import read_jdbc
from adpulse.sources.text import read_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_accumulate_upsert_replace_append(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, clicks long")
    fresh = spark.createDataFrame([("b", 5), ("c", 7)], "k string, clicks long")
    assert _rows(merge.accumulate(stored, fresh, ["k"])) == [("a", 1), ("b", 7), ("c", 7)]
    assert _rows(merge.upsert(stored, fresh, ["k"])) == [("a", 1), ("b", 5), ("c", 7)]
    ranked = spark.createDataFrame([("d1", "p1", 1), ("d1", "p1", 2), ("d1", "p2", 3)], "d string, p string, ad int")
    new = spark.createDataFrame([("d1", "p1", 9)], "d string, p string, ad int")
    assert _rows(merge.replace_groups(ranked, new, ["d", "p"])) == [("d1", "p1", 9), ("d1", "p2", 3)]
    listed = spark.createDataFrame([(1,), (1,)], "user_id long")
    cand = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    assert _rows(merge.append_new(listed, cand, "user_id")) == [(2,)]


def test_store_commits_once_per_batch(spark, workdir):
    store = TableStore(spark, f"{workdir}/store", "q")
    assert store.read("t") is None and store.last_batch() is None
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert store.commit(0, {"t": a, "u": b})
    assert not store.commit(0, {"t": b})
    assert _rows(store.read("t")) == [(1,)] and _rows(store.read("u")) == [(2,)]
    assert store.commit(1, {"t": b})
    assert _rows(store.read("t")) == [(2,)] and _rows(store.read("u")) == [(2,)]
    assert store.last_batch() == 1
    other = TableStore(spark, f"{workdir}/store", "other")
    assert other.read("t") is None
    assert other.commit(1, {"t": spark.createDataFrame([(7,)], "x int")})
    assert _rows(store.read("t")) == [(2,)] and _rows(other.read("t")) == [(7,)]


def test_store_jobs_share_a_store(spark, sf0001, workdir):
    from adpulse.plans import ad_store

    store = TableStore(spark, f"{workdir}/store", "ads")
    ledger = ad_store.ledger_accumulate_merge(spark, sf0001, store, batch_id=0)
    totals = ad_store.city_totals_upsert(spark, sf0001, store, batch_id=0)
    assert totals is not None and not totals.isEmpty()
    once = ledger.agg({"clicks": "sum"}).first()[0]
    assert ad_store.ledger_accumulate_merge(spark, sf0001, store, batch_id=1).agg({"clicks": "sum"}).first()[0] > once
    with pytest.raises(ValueError):
        ad_store.ledger_accumulate_merge(spark, sf0001, store)
    listed = spark.read.parquet(f"{sf0001}/ad_blocklist.parquet")
    ad_store.blacklist_append(spark, sf0001, store, batch_id=0)
    kept = store.read("blacklist").where("added_at IS NOT NULL")
    assert kept.columns == listed.columns and kept.exceptAll(listed).isEmpty() and listed.exceptAll(kept).isEmpty()


def test_store_merge_jobs_are_idempotent(spark, sf0001, workdir):
    from adpulse.plans import ad_store

    def store(name):
        return TableStore(spark, f"{workdir}/store", name)

    ledger = store("ledger")
    first = _rows(ad_store.ledger_accumulate_merge(spark, sf0001, ledger, batch_id=7))
    again = _rows(ad_store.ledger_accumulate_merge(spark, sf0001, ledger, batch_id=7))
    assert first == again == _rows(ad_store.ledger_accumulate_merge(spark, sf0001))
    totals_store = store("totals")
    totals = _rows(ad_store.city_totals_upsert(spark, sf0001, totals_store, batch_id=1))
    assert _rows(ad_store.city_totals_upsert(spark, sf0001, totals_store, batch_id=2)) == totals
    ranking = _rows(ad_store.province_top_replace(spark, sf0001, store("ranking"), batch_id=1))
    assert ranking == _rows(ad_store.province_top_replace(spark, sf0001))
    listed = store("blacklist")
    appended = ad_store.blacklist_append(spark, sf0001, listed, batch_id=1).collect()
    assert ad_store.blacklist_append(spark, sf0001, listed, batch_id=2).count() == 0
    assert len(appended) == ad_store.blacklist_append(spark, sf0001).count()


def test_write_text_round_trip(spark, workdir):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1.5)], "i int, s string, v double")
    write_text(df, f"{workdir}/out", files=1)
    assert sorted(r[0] for r in read_lines(spark, f"{workdir}/out").collect()) == ["1,a,", "2,,1.5"]


@pytest.fixture()
def derby():
    return f"jdbc:derby:memory:adpulse{uuid.uuid4().hex[:8]};create=true"


TYPES = "k VARCHAR(20)"


def test_jdbc_append_and_merges(spark, derby):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, clicks long")
    jdbc.jdbc_append(rows, derby, "LEDGER", column_types=TYPES)
    jdbc.jdbc_append(rows, derby, "DUPS", column_types=TYPES)
    jdbc.jdbc_append(rows, derby, "DUPS", column_types=TYPES)
    assert len(read_jdbc(spark, derby, "DUPS").collect()) == 4

    jdbc.ensure_batch_log(spark, derby, "BATCH_LOG")
    inc = spark.createDataFrame([("b", 5), ("c", 7)], "k string, clicks long")
    kw = dict(column_types=TYPES, batch_log="BATCH_LOG", query="ledger", batch_id=0)
    assert jdbc.jdbc_accumulate(inc, derby, "LEDGER", ["k"], "clicks", **kw)
    assert not jdbc.jdbc_accumulate(inc, derby, "LEDGER", ["k"], "clicks", **kw)
    got = sorted((r["k"], r["clicks"]) for r in read_jdbc(spark, derby, "LEDGER").collect())
    assert got == [("a", 1), ("b", 7), ("c", 7)]

    jdbc.jdbc_append(rows, derby, "TOTALS", column_types=TYPES)
    for _ in range(2):
        jdbc.jdbc_upsert(inc, derby, "TOTALS", ["k"], column_types=TYPES)
    got = sorted((r["k"], r["clicks"]) for r in read_jdbc(spark, derby, "TOTALS").collect())
    assert got == [("a", 1), ("b", 5), ("c", 7)]

    ranking = spark.createDataFrame([("p1", 1), ("p1", 2), ("p2", 3)], "k string, clicks long")
    jdbc.jdbc_append(ranking, derby, "RANKING", column_types=TYPES)
    fresh = spark.createDataFrame([("p1", 9)], "k string, clicks long")
    jdbc.jdbc_replace_groups(fresh, derby, "RANKING", ["k"], column_types=TYPES)
    got = sorted((r["k"], r["clicks"]) for r in read_jdbc(spark, derby, "RANKING").collect())
    assert got == [("p1", 9), ("p2", 3)]


@pytest.mark.parametrize("key", ["n", "day"])
def test_database_table_is_read_in_ranges(spark, derby, key):
    rows = spark.range(100).selectExpr("id AS n", "date_add(date'2026-01-01', int(id % 40)) AS day").union(
        spark.sql("SELECT CAST(NULL AS BIGINT), CAST(NULL AS DATE)"))
    rows.write.jdbc(derby, "SPLIT")
    split = read_jdbc(spark, derby, "SPLIT", split_by=key, parts=5)
    assert split.rdd.getNumPartitions() == 5
    assert len({r[0] for r in split.select(F.spark_partition_id()).distinct().collect()}) == 5
    assert sorted(map(str, split.collect())) == sorted(map(str, rows.collect()))
    rows.limit(0).write.jdbc(derby, "NOTHING")
    assert read_jdbc(spark, derby, "NOTHING", split_by=key).isEmpty()


def test_jdbc_failure_rolls_back(spark, derby):
    rows = spark.createDataFrame([("a", 1)], "k string, clicks long")
    jdbc.jdbc_append(rows, derby, "T", column_types=TYPES)
    with pytest.raises(Exception):
        jdbc.execute(spark, derby, ["DELETE FROM T", "INSERT INTO NO_SUCH_TABLE VALUES (1)"])
    assert len(read_jdbc(spark, derby, "T").collect()) == 1


def test_store_adds_increments_by_date(spark, workdir):
    import datetime as dt

    store = TableStore(spark, f"{workdir}/store", "dated")
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = "click_date date, k string, clicks long"
    parts = [[(d1, "x", 1), (d2, "y", 2)], [(d2, "y", 5)], []]
    for b, rows in enumerate(parts):
        store.commit(b, {"ledger": spark.createDataFrame(rows, schema)}, ["ledger"], {"ledger": "click_date"})
    got = store.read("ledger")
    assert got.schema.simpleString() == "struct<click_date:date,k:string,clicks:bigint>"
    assert _rows(got) == [(d1, "x", 1), (d2, "y", 2), (d2, "y", 5)]
    plan = got.where(got.click_date == d1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(click_date" in plan


def test_mysql_merges_are_stated_without_merge():
    cols, keys = ["k", "clicks"], ["k"]
    add = jdbc.merge_statements("T", "S", cols, keys, "accumulate", "clicks", ["k"], jdbc.dialect_of("jdbc:mysql://host/db"))
    same = "CAST(t.`k` AS BINARY) = CAST(s.`k` AS BINARY)"
    assert add == [
        f"UPDATE T t JOIN S s ON {same} SET t.`clicks` = t.`clicks` + s.`clicks`",
        f"INSERT INTO T (`k`, `clicks`) SELECT s.`k`, s.`clicks` FROM S s WHERE NOT EXISTS (SELECT 1 FROM T t WHERE {same})",
    ]
    groups = jdbc.merge_statements("T", "S", cols, keys, "replace_groups", None, ["k"], "mysql")
    assert groups == [
        "DELETE FROM T WHERE EXISTS (SELECT 1 FROM S s WHERE CAST(s.`k` AS BINARY) = CAST(T.`k` AS BINARY))",
        "INSERT INTO T (`k`, `clicks`) SELECT `k`, `clicks` FROM S",
    ]


def test_jdbc_merge_keys_keep_trailing_spaces(spark, derby):
    rows = spark.createDataFrame([("P", 1)], "k string, clicks long")
    jdbc.jdbc_append(rows, derby, "PADDED", column_types=TYPES)
    inc = spark.createDataFrame([("P ", 5)], "k string, clicks long")
    jdbc.jdbc_accumulate(inc, derby, "PADDED", ["k"], "clicks", column_types=TYPES)
    got = sorted((r["k"], r["clicks"]) for r in read_jdbc(spark, derby, "PADDED").collect())
    assert got == [("P", 1), ("P ", 5)]


def test_merging_runs_keeps_contents_and_batch_ids(spark, workdir):
    import os

    store = TableStore(spark, f"{workdir}/store", "merged")
    add = lambda b: store.commit(b, {"t": spark.createDataFrame([("x", b), (f"k{b}", 1)], "k string, clicks long")}, ["t"])
    sums = lambda rows: rows.groupBy("k").agg({"clicks": "sum"}).toDF("k", "clicks")
    for b in range(5):
        assert add(b)
        store.merge_runs("t", sums, fan_in=2)
    # Five batches: runs of four, and one.
    assert _rows(sums(store.read("t"))) == [*((f"k{b}", 1) for b in range(5)), ("x", 10)]
    assert store.read("t").where("k = 'x'").count() == 2
    assert store.last_batch() == 4 and not add(4) and add(5)
    fresh = TableStore(spark, f"{workdir}/store", "merged")
    assert _rows(fresh.read("t")) == _rows(store.read("t"))
    assert len(os.listdir(f"{workdir}/store/merged/t")) <= 5
