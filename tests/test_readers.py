"""Text readers: line endings, split rules and error policies."""

import pytest

from adpulse.sources import text
from adpulse.sources.feeds import parse_ad_clicks


def _write(path, content: bytes):
    with open(path, "wb") as fh:
        fh.write(content)
    return path


def test_read_lines_ends_at_lf_crlf_and_cr(spark, workdir):
    p = _write(f"{workdir}/a.txt", "é\tx \r\nb\rc\n\n".encode())
    assert [r[0] for r in text.read_lines(spark, p).collect()] == ["é\tx ", "b", "c", ""]


def test_read_delimited_policies(spark, workdir):
    p = _write(f"{workdir}/v.txt", b"id1,user1,3,u,extra\nid2,,x,v\nid3,n\n")
    schema = "visitor_id string, user_name string, metric int, url string"
    rows = text.read_delimited(spark, p, schema, on_error="null").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("id1", "user1", 3, "u"), ("id2", "", None, "v"), ("id3", "n", None, None)]
    assert len(text.read_delimited(spark, p, schema, on_error="drop").collect()) == 2
    with pytest.raises(Exception):
        text.read_delimited(spark, p, schema, on_error="fail").collect()
    named = text.read_named_fields(spark, p, "visitor_id user_name metric url").collect()
    assert sorted(tuple(r) for r in named)[1] == ("id2", "", "x", "v")


def test_read_cells_policies(spark, workdir):
    p = _write(f"{workdir}/c.txt", b"1,2,0.5\n3,4,\nx,1,2\n5,,1\n")
    assert sorted(tuple(r) for r in text.read_cells(spark, p, on_error="drop").collect()) == [
        (1, 2, 0.5), (3, 4, None)]
    with pytest.raises(Exception):
        text.read_cells(spark, p).collect()


def test_read_vectors_and_adjacency(spark, workdir):
    p = _write(f"{workdir}/p.txt", b"1.5,2,NaN\n4,5\n")
    rows = [r[0] for r in text.read_vectors(spark, p).collect()]
    assert rows[0][:2] == [1.5, 2.0] and rows[0][2] != rows[0][2] and rows[1] == [4.0, 5.0]
    a = _write(f"{workdir}/f.txt", b"A B C D E F\nF\nB A C A\n")
    got = [tuple(r) for r in text.read_adjacency(spark, a).collect()]
    assert got == [("A", ["B", "C", "D", "E", "F"]), ("F", []), ("B", ["A", "C", "A"])]


def test_parse_ad_clicks_quarantines(spark):
    # Made-up wire lines; the last three are malformed.
    lines = [
        (1, "1772496000000\t10.0.0.1\t5\t7\tP\tC"),
        (2, "1772496000000\t10.0.0.1\t5\t7\tP\tC\t\t"),
        (3, "1772496000000\t\t5\t7\tP\tC"),
        (4, "x\t10.0.0.1\t5\t7\tP\tC"),
        (5, "1772496000000\t10.0.0.1\t5\t99999999999\tP\tC"),
    ]
    df = spark.createDataFrame(lines, "msg_id long, line string")
    clicks, bad = parse_ad_clicks(df, "line", carry=["msg_id"])
    assert sorted(r.msg_id for r in clicks.collect()) == [1, 2]
    assert sorted(r.msg_id for r in bad.collect()) == [3, 4, 5]
    assert str(clicks.first().click_date) == "2026-03-03"
