"""Grammar edge cases of the training and wire parsers, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import parsing, render

BASE = '192.0.2.10 - - [05/Mar/2024:10:00:00 +0330] "GET /a?q=1 HTTP/1.1" 200 512 "-" "agent/1 (x, y)" "-"'


def _lines(spark, values):
    return spark.createDataFrame([(i, "h/access.log", v) for i, v in enumerate(values)],
                                 "line_id long, source string, value string")


def _one(df):
    rows = df.collect()
    return rows[0] if rows else None


def test_base_line_both_grammars(spark):
    lines = _lines(spark, [BASE])
    t = _one(parsing.parse_access_log(lines))
    assert t.path == "/a?q=1"
    assert t.time == dt.datetime(2024, 3, 5, 6, 30, 0)
    assert (t.ip, t.method, t.status, t.size, t.referrer, t.user_agent) == (
        "192.0.2.10", "GET", 200, 512, "-", "agent/1 (x, y)")
    w = _one(parsing.parse_wire_events(lines))
    assert w.request_arg == "/a?q=1 HTTP/1.1"
    assert w.date_time == "05/Mar/2024:10:00:00 +0330"
    assert (w.status_code, w.response_size) == (200, 512)


@pytest.mark.parametrize("change,training,wire", [
    (lambda s: s.rsplit(' "-"', 1)[0], "parsed", "parsed"),
    (lambda s: s.replace(" 512 ", " - "), "null_size", "null_size"),
    (lambda s: s.replace("- - [", "- alice [", 1), "parsed", "dropped"),
    (lambda s: s.replace('"GET /a?q=1 HTTP/1.1"', '"GET /a"'), "dropped", "parsed"),
    (lambda s: s.replace(" 200 ", " 20 "), "dropped", "dropped"),
    (lambda s: "", "dropped", "dropped"),
    (lambda s: s.split(' "agent')[0], "dropped", "dropped"),
    (lambda s: "  " + s + " \r\n", "parsed", "parsed"),
])
def test_changed_lines(spark, change, training, wire):
    lines = _lines(spark, [change(BASE)])
    t = _one(parsing.parse_access_log(lines))
    w = _one(parsing.parse_wire_events(lines))
    sizes = {"parsed": 512, "null_size": None}
    assert (t is None) == (training == "dropped")
    if t is not None:
        assert t.size == sizes[training]
    assert (w is None) == (wire == "dropped")
    if w is not None:
        assert w.response_size == sizes[wire]


def test_path_with_space_and_empty_referrer(spark):
    line = BASE.replace("/a?q=1 HTTP", "/a b HTTP").replace('"-" "agent', '"" "agent')
    t = _one(parsing.parse_access_log(_lines(spark, [line])))
    assert t.path == "/a b" and t.referrer == ""
    w = _one(parsing.parse_wire_events(_lines(spark, [line])))
    assert w.request_arg == "/a b HTTP/1.1"


def test_impossible_date_is_null_time_and_quarantined(spark):
    line = BASE.replace("05/Mar/2024", "31/Feb/2024")
    lines = _lines(spark, [line, "junk", BASE])
    t = _one(parsing.parse_access_log(lines.filter("line_id = 0")))
    assert t is not None and t.time is None
    q = {r.line_id: r.reason for r in parsing.quarantine_malformed_lines(lines).collect()}
    assert q == {0: "bad_time", 1: "unmatched"}


def test_group_holding_separator_falls_back(spark):
    # Made-up line whose agent holds a NUL character.
    line = BASE.replace("agent/1", "agent\u00001")
    t = _one(parsing.parse_access_log(_lines(spark, [line])))
    assert t.user_agent == "agent\u00001 (x, y)" and t.referrer == "-"


def test_render_then_parse_returns_request(spark):
    rows = [("10.0.0.1", dt.datetime(2026, 3, 2, 1, 2, 3, 456000), "GET", "/x", 404, None, "", "a, b")]
    log = spark.createDataFrame(rows, "ip string, time timestamp, method string, path string, status int, "
                                      "size long, referrer string, user_agent string")
    line = render.render_access_log(log, "+0330").first().line
    assert line == '10.0.0.1 - - [02/Mar/2026:04:32:03 +0330] "GET /x HTTP/1.1" 404 - "" "a, b"'
    back = parsing.parse_access_log(render.render_access_log(log, "+0330"), value_col="line", keep=[]).first()
    assert back.time == dt.datetime(2026, 3, 2, 1, 2, 3)
    assert back.size is None and back.user_agent == "a, b"


def test_render_is_independent_of_session_zone(spark):
    log = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0, 0),)], "time timestamp")
    log = log.select(F.lit("1.1.1.1").alias("ip"), "time", F.lit("GET").alias("method"),
                     F.lit("/").alias("path"), F.lit(200).alias("status"), F.lit(1).cast("long").alias("size"),
                     F.lit("-").alias("referrer"), F.lit("-").alias("user_agent"))
    before = render.render_access_log(log, "-0500").first().line
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = render.render_access_log(log, "-0500").first().line
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and "[01/Mar/2026:19:00:00 -0500]" in before


def test_text_log_files_and_malformed_filter(spark, scratch):
    from loglens.sources.logs import read_log_files, trim_lines, write_log_lines

    path = scratch("text-log")
    lines = spark.createDataFrame([(BASE,), ("not a log line",), ("  " + BASE + "\r",)], "line string")
    write_log_lines(lines, path)
    read = read_log_files(spark, path)
    assert read.count() == 3 and read.filter("source LIKE '%part-%'").count() == 3
    assert parsing.drop_malformed(read).count() == 2
    assert {r.line for r in trim_lines(read).collect()} == {BASE, "not a log line"}


def test_wall_clock_reading_ignores_offset(spark):
    t = _one(parsing.parse_access_log(_lines(spark, [BASE]), apply_offset=False))
    assert t.time == dt.datetime(2024, 3, 5, 10, 0, 0)
