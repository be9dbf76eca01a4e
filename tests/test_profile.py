"""Profiles on small made-up request tables: ties, nulls and shares."""

import datetime as dt

import pytest

from loglens.operators import profile

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
REQ = "ip string, time timestamp, method string, path string, status int, size long, referrer string, user_agent string"


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_busiest_client_ties_go_to_the_smallest_address(spark):
    rows = [("b", T0, "GET", "/", 200, None, "", "x"), ("b", T0, "GET", "/", 200, 5, "-", "x"),
            ("a", T0, "get", "/p", 404, 7, "-", ""), ("a", T0, "GET", "/", 200, None, "-", "x"),
            ("é", T0 + dt.timedelta(seconds=3), "GET", "/", 500, 1, "-", "x")]
    p = profile.traffic_profile(_requests(spark, rows)).first()
    assert (p.top_ip, p.top_ip_requests) == ("a", 2)
    assert (p.requests, p.distinct_ips, p.distinct_paths, p.distinct_statuses) == (5, 3, 2, 3)
    assert (p.distinct_referrers, p.distinct_agents) == (2, 2)
    assert (p.min_size, p.max_size) == (1, 7)
    assert (p.first_time, p.last_time) == (T0, T0 + dt.timedelta(seconds=3))


def test_shares_and_bounds(spark):
    rows = [("a", T0, "GET", "/", 200, None, "-", "x")] * 3 + [("a", T0, "get", "/", 200, None, "-", "x")]
    log = _requests(spark, rows)
    shares = {r.method: (r.rows, r.share) for r in profile.method_shares(log).collect()}
    assert shares == {"GET": (3, pytest.approx(0.75)), "get": (1, pytest.approx(0.25))}
    b = profile.log_bounds(log).first()
    assert (b.rows, b.min_size, b.max_size, b.latest_time) == (4, None, None, T0)
    pools = {(r.field, r.value) for r in profile.value_pools(log).collect()}
    assert ("status", "200") in pools and ("method", "get") in pools and ("referrer", "-") in pools
