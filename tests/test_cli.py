"""The command-line runner."""

from adpulse.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_ads_excluding_heavy" in out and "friend_pairs" in out
    assert "top_ads_excluding_heavy" in available_jobs()


def test_runs_a_job_and_writes_parquet(spark, sf0001, workdir):
    assert main(["top_ads_by_province", sf0001, f"{workdir}/out"]) == 0
    written = spark.read.parquet(f"{workdir}/out")
    assert written.columns == ["click_date", "province", "ad_id", "clicks", "rank"]
    assert written.count() > 0
