"""CSV round trip and address rules."""

import datetime as dt

from loglens.operators import addresses
from loglens.sources.csv import read_labelled_csv, write_labelled_csv

LABELLED = ("ip string, time timestamp, method string, path string, status int, size long, "
            "referrer string, user_agent string, anomalous int, category string")


def test_labelled_csv_round_trip_keeps_everything(spark, scratch):
    rows = [
        ("1.1.1.1", dt.datetime(2026, 3, 2, 1, 2, 3, 456000), "GET", "/a,b", 200, None, "", ' x "q" \\ ', 0,
         "not anomalous"),
        ("1.1.1.1", dt.datetime(2026, 3, 2, 1, 2, 3, 456000), "GET", "/a,b", 200, None, "", ' x "q" \\ ', 0,
         "not anomalous"),
        ("ü", dt.datetime(2026, 3, 2, 1, 2, 4, 1000), "POST", "/łódź\nnext", 503, 9_000_000_000, "-", "", 1,
         "ddos"),
    ]
    df = spark.createDataFrame(rows, LABELLED)
    path = scratch("csv")
    write_labelled_csv(df, path)
    back = read_labelled_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_address_rules(spark):
    # Made-up addresses for the test.
    rows = [(1, "a.b+c@example.org"), (2, "a%b@example.org"), (3, "a@example"), (4, "a b@example.org"),
            (5, "ok@example.org\n"), (6, None), (7, ""), (8, "x@ex　ample.org"), (9, "ü@example.org")]
    df = spark.createDataFrame(rows, "signup_id long, address string")
    got = {r.signup_id: (r.valid_strict, r.valid_loose) for r in addresses.validate_addresses(df).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, False), 4: (False, False),
                   5: (False, False), 6: (False, False), 7: (False, False), 8: (False, False),
                   9: (False, True)}
    assert [r.signup_id for r in addresses.accepted_subscribers(df).collect()] == [1]


def test_subscriber_list_appends_without_deduplicating(spark, scratch):
    # Made-up sign-ups, one address submitted twice.
    df = spark.createDataFrame([(1, "a@example.org"), (2, "a@example.org"), (3, "bad")],
                               "signup_id long, address string")
    path = scratch("subscribers")
    addresses.append_subscribers(addresses.accepted_subscribers(df), path)
    addresses.append_subscribers(addresses.accepted_subscribers(df), path)
    rows = spark.read.parquet(path)
    assert rows.count() == 4 and rows.filter("signup_id = 3").count() == 0
