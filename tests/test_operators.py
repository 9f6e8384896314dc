"""Golden cases for the relational operators and scalar functions."""

import pytest
from pyspark.sql import functions as F

from adpulse.functions import aggregates, scalar
from adpulse.operators import adclicks as ads
from adpulse.operators import relational as rel


def test_split_fields_follows_jvm_rule(spark):
    df = spark.createDataFrame([("a\tb\t",), ("",), ("\t\t",), ("a\t\tb",), (None,)], "s string")
    got = [r[0] for r in df.select(scalar.split_fields("s", "\t")).collect()]
    assert got == [["a", "b"], [""], [], ["a", "", "b"], None]


def test_trim_control_strips_up_to_space(spark):
    df = spark.createDataFrame([(" \thadoop\r ",), ("x y",), (None,)], "s string")
    assert [r[0] for r in df.select(scalar.trim_control("s")).collect()] == ["hadoop", "x y", None]


def test_sample_log_lines_give_five_views_and_36_tokens(spark):
    # Six made-up log lines in the wire format; five are views.
    lines = [f"2026-03-0{k}\t17727{k}0000000\t{k}\t{k}\tchan\t{'view' if k != 3 else 'register'}\t"
             for k in range(1, 7)]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    tokens = rel.explode_tokens(df, "value", "\t")
    assert tokens.count() == 36
    assert tokens.where(F.col("token") == "").count() == 0
    from adpulse.sources.feeds import parse_user_log

    rows, bad = parse_user_log(df)
    assert rel.filter_action(rows, "view").count() == 5 and bad.count() == 0


def test_drop_denied_and_count(spark):
    df = spark.createDataFrame([("hadoop",), (" mahout\t",), ("Hadoop",), ("hadoop x",), ("",)], "line string")
    kept = [r[0] for r in rel.drop_denied(df, "line", ["hadoop", "mahout"]).collect()]
    assert kept == ["Hadoop", "hadoop x", ""]
    assert df.where(rel.is_denied("line", ["hadoop", "mahout"])).count() == 2


def test_two_level_aggregate_uses_bucket_column(spark):
    df = spark.createDataFrame([(1, 2, 0), (1, 3, 1), (2, 2, 2), (2, 4, 3)], "k int, v int, b int")
    per_row = rel.two_level_aggregate(df, ["k"], "v", "b", zero=4)
    assert sorted(tuple(r) for r in per_row.collect()) == [(1, 8), (2, 8)]
    one = rel.two_level_aggregate(df.withColumn("b", F.lit(0)), ["k"], "v", "b", zero=4)
    assert sorted(tuple(r) for r in one.collect()) == [(1, 4), (2, 4)]
    # Physical partitioning never matters.
    assert sorted(rel.two_level_aggregate(df.repartition(4), ["k"], "v", "b", 4).collect()) == sorted(per_row.collect())


def test_sum_count_by_key_counts_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (2, 5), (2, None)], "k int, v int")
    got = sorted(tuple(r) for r in rel.sum_count_by_key(df, ["k"], "v").collect())
    assert got == [(1, 5, 2), (2, 9, 2)]


def test_group_values_by_parity(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 8)], "v int")
    got = dict(tuple(r) for r in rel.group_values(df, scalar.parity_key("v"), "v").collect())
    assert got == {1: [2, 4, 6], 2: [1, 3, 5, 7]}


def test_concat_by_key_keeps_duplicates_in_value_order(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "d"), ("a", "d"), ("a", "b")], "k string, v string")
    got = dict(tuple(r) for r in rel.concat_by_key(df, ["k"], "v").collect())
    assert got == {"a": "b b d", "c": "d"}


def test_cartesian_keeps_duplicates_and_nulls(spark):
    left = spark.createDataFrame([(v,) for v in range(1, 8)], "x int")
    right = spark.createDataFrame([(1,)] * 7 + [(None,)], "y int")
    out = rel.cartesian(left, right)
    assert out.count() == 56
    assert out.where("y IS NULL").count() == 7
    assert out.groupBy("x", "y").count().where("count = 7").count() == 7


def test_zip_rows_pairs_by_position(spark):
    left = spark.createDataFrame([(v,) for v in range(8, 0, -1)], "n int")
    right = spark.createDataFrame([(c,) for c in "hgfedcba"], "c string")
    got = sorted((r["n"], r["c"]) for r in rel.zip_rows(left, right, ["n"], ["c"]).collect())
    assert got == list(zip(range(1, 9), "abcdefgh"))


def test_zip_rows_rejects_unequal_lengths(spark):
    left = spark.createDataFrame([(v,) for v in range(1, 5)], "n int")
    right = spark.createDataFrame([(v,) for v in range(1, 9)], "m int")
    with pytest.raises(ValueError):
        rel.zip_rows(left, right, ["n"], ["m"])


def test_take_first_and_sort_rows(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 8, 1, 7, 2, 6, 4]], "v int")
    assert [r[0] for r in rel.take_first(df, ["v"], 3).collect()] == [1, 2, 3]
    perm = spark.createDataFrame([(v,) for v in [3, 9, 0, 5, 1, 8, 2, 7, 4, 6]], "v int").repartition(3)
    rows = rel.sort_rows(perm, ["v"]).collect()
    assert [(r["v"], r["position"]) for r in rows] == [(v, v + 1) for v in range(10)]


def test_positions_are_gapless_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    pos = rel.with_positions(df, ["k", "id"], partitions=13)
    got = pos.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(got) == (1, 5000, 5000)
    first = pos.orderBy("position").limit(3).collect()
    assert [r["k"] for r in first] == sorted(r["k"] for r in df.collect())[:3]


def test_derive_squares(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    got = [tuple(r) for r in rel.derive(df, sq=F.col("x") * F.col("x")).orderBy("x").collect()]
    assert got == [(1, 1), (2, 4), (3, 9)]


def test_filter_range_and_row_map(spark):
    people = spark.createDataFrame([("Michael", 29), ("Andy", 30), ("Justin", 19)], "name string, age int")
    teen = rel.filter_range(people, "age", 13, 19)
    got = teen.select(scalar.row_to_map("name", "age").alias("m")).collect()
    assert [r["m"] for r in got] == [{"name": "Justin", "age": "19"}]


def test_add_ints_nulls_and_overflow(spark):
    df = spark.createDataFrame([(1, 2), (None, None), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(scalar.add_ints("a", "b")).collect()] == [3, None, None]
    big = spark.createDataFrame([(2147483647, 1)], "a int, b int")
    with pytest.raises(Exception):
        big.select(scalar.add_ints("a", "b")).collect()


def test_greet(spark):
    df = spark.createDataFrame([(" Ann ",), (None,)], "s string")
    assert [r[0] for r in df.select(scalar.greet("s")).collect()] == ["HelloWorld  Ann ", None]


def test_typed_sum_dispatch(spark):
    ints = spark.createDataFrame([(1,), (None,), (2,)], "v int")
    assert ints.agg(aggregates.typed_sum_expr(ints, "v")).first()[0] == 3
    nulls = spark.createDataFrame([(None,)], "v int")
    assert nulls.agg(aggregates.typed_sum_expr(nulls, "v")).first()[0] is None
    texts = spark.createDataFrame([("1.5",), ("x",)], "v string")
    assert texts.agg(aggregates.typed_sum_expr(texts, "v")).first()[0] == 1.5
    bools = spark.createDataFrame([(True,)], "v boolean")
    with pytest.raises(TypeError):
        aggregates.typed_sum_expr(bools, "v")
    dec = spark.createDataFrame([(1,)], "v int").select(F.col("v").cast("decimal(10,2)").alias("v"))
    with pytest.raises(TypeError):
        aggregates.typed_sum_expr(dec, "v")
    times = spark.createDataFrame([(1,), (2,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    out = aggregates.typed_sum(times, "t")
    assert out.first()[0] == 3 and dict(out.dtypes)["t_sum"] == "bigint"


def test_temporary_function_lifecycle(spark):
    with aggregates.temporary_function(spark, "plus_two", "a INT", "INT", "a + 2"):
        assert spark.sql("SELECT plus_two(40)").first()[0] == 42
    with pytest.raises(Exception):
        spark.sql("SELECT plus_two(1)").collect()


def test_time_helpers_are_utc(spark):
    df = spark.createDataFrame([(1772496000123,)], "ms long")  # 2026-03-03 00:00:00.123 UTC
    day, hour, minute = scalar.time_parts("ms")
    r = df.select(day, hour, minute, *scalar.format_event_time(F.timestamp_millis("ms"))).first()
    assert (str(r[0]), r[1], r[2], r[3], r[4]) == ("2026-03-03", 0, 0, "2026-03-03", 1772496000123)


def test_parsing_and_trimming_at_the_true_end(spark):
    from adpulse.sources.feeds import click_events, parse_ad_clicks, parse_user_log

    # Made-up lines: a number with a line break, and a time no timestamp can hold.
    good, largest = "2026-03-02\t1772496000123\t1\t2\tnews\tview\t", 2**63 - 1
    lines = spark.createDataFrame([(good,), (good.replace("\t1\t", "\t1\r\t"),), (good.replace("1772496000123", str(largest)),)], "value string")
    rows, quarantine = parse_user_log(lines)
    assert (rows.count(), quarantine.count()) == (1, 2)
    clicks, quarantine = parse_ad_clicks(spark.createDataFrame([(f"{largest}\tip\t1\t2\tp\tc",)], "line string"))
    assert clicks.isEmpty() and quarantine.count() == 1
    feed = spark.createDataFrame([(1, largest, "ip", 1, 2, "p", "c")], "msg_id long, click_ms long, ip string, user_id long, ad_id int, province string, city string")
    assert click_events(feed).isEmpty()
    texts = ["x \u2028", "x \u0085", "\u2029 x", "\t x \r\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(scalar.trim_control("t")).collect()
    assert [r[0] for r in got] == ["x \u2028", "x \u0085", "\u2029 x", "x"]


def test_publish_encoding_round_trips_tab_terminated_lines(spark, sf001):
    from adpulse.sinks.writers import encode_user_log
    from adpulse.sources.feeds import distinct_log_lines, parse_user_log

    lines = distinct_log_lines(spark.read.parquet(f"{sf001}/user_log_lines.parquet").select("log_offset", "value"))
    rows, _ = parse_user_log(lines, "value", carry=["log_offset"])
    messages = encode_user_log(rows, carry=["log_offset"]).join(
        lines.withColumnRenamed("value", "line"), "log_offset")
    tab_ended = messages.where(F.col("line").endswith("\t"))
    assert tab_ended.count() > 0
    assert tab_ended.where(F.col("value") != F.col("line")).count() == 0
    keys = messages.select("msg_key")
    assert keys.where(~F.col("msg_key").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0
    assert keys.distinct().count() == messages.count()


def test_small_relational_helpers(spark, capsys):
    from adpulse.sinks.writers import preview

    df = spark.createDataFrame([(1, "a,b", "7"), (1, "a,b", "x"), (2, None, "9")], "k int, s string, n string")
    assert rel.count_rows(df).first()[0] == 3
    assert sorted(tuple(r) for r in rel.distinct_keys(df, ["k", "s"]).collect()) == [(1, "a,b"), (2, None)]
    assert rel.project(df, 0, "n").columns == ["k", "n"]
    got = rel.run_sql(spark, "SELECT k, count(*) AS c FROM t GROUP BY k ORDER BY k", t=df).collect()
    assert [tuple(r) for r in got] == [(1, 2), (2, 1)]
    row = df.select(
        scalar.join_fields("|", "k", "s"),
        scalar.to_number("n", "int"),
        scalar.field_at(scalar.split_fields("s", ","), 1),
        scalar.field_at(scalar.split_fields("s", ","), 5),
    ).collect()
    assert [tuple(r) for r in row] == [("1|a,b", 7, "b", None), ("1|a,b", None, "b", None), ("2|", 9, None, None)]
    with pytest.raises(Exception):
        df.select(scalar.to_number("n", "int", on_error="fail")).collect()
    assert [tuple(r) for r in rel.sum_by_key(df.withColumn("v", F.lit(2)), ["k"], "v").orderBy("k").collect()] == [(1, 4), (2, 2)]
    preview(df, 2)
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_top_ads_ties_break_by_ad_and_never_add_rows(spark):
    from adpulse.operators import adclicks as ads

    d = "2026-03-02"
    # Six ads tie at 5 clicks in one province; another province has two ads.
    rows = [(d, a, "P", "C", 5) for a in [9, 3, 7, 1, 5, 2]] + [(d, 4, "Q", "C", 2), (d, 8, "Q", "D", 3)]
    totals = spark.createDataFrame(rows, "click_date string, ad_id int, province string, city string, clicks long")
    totals = totals.withColumn("click_date", F.to_date("click_date"))
    got = sorted((r.province, r.rank, r.ad_id, r.clicks) for r in ads.top_ads_by_province(totals, 5).collect())
    assert got == [("P", 1, 1, 5), ("P", 2, 2, 5), ("P", 3, 3, 5), ("P", 4, 5, 5), ("P", 5, 7, 5),
                   ("Q", 1, 8, 3), ("Q", 2, 4, 2)]


CLICKS = [  # day, user, ad, ip
    (1, "ann", 7, "x"), (1, "ann", 7, "x"), (1, "ann", 7, "y"), (1, "ann", 8, "x"), (2, "ann", 7, "x"),
    (1, "bob", 7, "x"), (1, "bob", 7, "x"), (2, "bob", 7, "y"), (1, "cat", 9, "z"),
]


def _small_clicks(spark):
    return spark.createDataFrame(CLICKS, "click_date int, user_id string, ad_id int, ip string")


def test_heavy_clickers_by_hand(spark):
    daily = ads.daily_ad_counts(_small_clicks(spark))
    assert [tuple(r) for r in ads.heavy_clickers(daily, 2).collect()] == [("ann", 3)]
    assert sorted(tuple(r) for r in ads.heavy_clickers(daily, 1).collect()) == [("ann", 3), ("bob", 2)]
    assert ads.heavy_clickers(daily, 3).isEmpty()


def test_listed_users_by_hand(spark):
    listed = spark.createDataFrame([("bob",), ("bob",), ("eve",)], "user_id string")
    flagged = ads.flag_listed(_small_clicks(spark), listed).groupBy("user_id", "listed").count()
    assert sorted(tuple(r) for r in flagged.collect()) == [("ann", False, 5), ("bob", True, 3), ("cat", False, 1)]
    nobody = spark.createDataFrame([(None,)], "user_id string")
    assert [tuple(r) for r in ads.flag_listed(nobody, listed).collect()] == [(None, False)]


def test_shared_ips_by_hand(spark):
    shared = ads.shared_ips(_small_clicks(spark))
    assert [tuple(r) for r in shared.select("click_date", "ip", "users", "clicks").collect()] == [(1, "x", 2, 5)]
