"""Properties: text rules against plain-Python models, and results that do
not depend on partitioning or on batch versus stream evaluation."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.scalar import split_fields, trim_control
from adpulse.operators import adclicks as ads
from adpulse.plans import ad_reports, graph_grid_clusters, visit_reports
from adpulse.sources.feeds import click_events
from adpulse.sources.tables import load_table
from tests.oracle import rows_of_spark
from tests.streams import land_in_slices


def jvm_split(text: str, sep: str) -> list[str]:
    """The JVM String.split rule with a literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jvm_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


TEXT = st.text(alphabet=st.sampled_from(["a", "b", "\t", " ", ",", "\r", "é", "\x01"]), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=30, max_size=60))
def test_split_and_trim_match_jvm_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_fields("s", "\t").alias("tab"), split_fields("s", ",").alias("comma"),
                     trim_control("s").alias("trim")).collect()
    for r in rows:
        assert r.tab == jvm_split(r.s, "\t")
        assert r.comma == jvm_split(r.s, ",")
        assert r.trim == jvm_trim(r.s)


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    jobs = [ad_reports.top_ads_excluding_heavy, ad_reports.click_counts, ad_reports.two_level_aggregate,
            visit_reports.visit_breakdown, graph_grid_clusters.common_friends, ad_reports.click_positions]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ["1", "7"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of_spark(job(spark, odd_dir)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _feed_stream(spark, base, workdir):
    cuts = [dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)]
    land_in_slices(f"{base}/ad_click_feed.parquet", f"{workdir}/feed", cuts)
    schema = load_table(spark, base, "ad_click_feed").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/feed")


def test_blacklist_anti_join_on_a_stream(spark, sf0001, workdir):
    stream = _feed_stream(spark, sf0001, workdir)
    kept = ads.exclude_listed(click_events(stream, keep=["ts", "user_id", "ad_id"]),
                              load_table(spark, sf0001, "ad_blocklist"), "user_id")
    q = (kept.select("msg_id", "ts", "user_id", "ad_id").writeStream.format("parquet")
         .option("path", f"{workdir}/out").option("checkpointLocation", f"{workdir}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = rows_of_spark(spark.read.parquet(f"{workdir}/out"))
    assert got == rows_of_spark(ad_reports.exclude_listed_clicks(spark, sf0001))


def test_approx_distinct_users_on_a_stream(spark, sf0001, workdir):
    stream = _feed_stream(spark, sf0001, workdir)
    approx = ads.approx_distinct_users(click_events(stream, keep=["click_date", "ad_id", "user_id"]))
    out = f"{workdir}/approx"

    def sink(batch, batch_id):
        batch.write.mode("overwrite").parquet(out)

    q = (approx.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", f"{workdir}/ckpt2").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    clicks = click_events(load_table(spark, sf0001, "ad_click_feed"), keep=["click_date", "ad_id", "user_id"])
    exact = clicks.groupBy("click_date", "ad_id").agg(F.count_distinct("user_id").alias("exact"))
    both = got.join(exact, ["click_date", "ad_id"], "full")
    err = F.abs(F.col("users") - F.col("exact")) / F.col("exact")
    r = both.agg(F.count("users"), F.count("exact"), F.max(err)).first()
    assert r[0] == r[1] and r[2] <= 0.10
