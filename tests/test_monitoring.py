"""Monitoring jobs against plain recomputation on the same tables."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from loglens.operators import evaluation, wire
from loglens.plans import monitoring as m
from loglens.plans.training import score_log_batch
from loglens.sources.tables import read_table
from loglens.streaming.jobs import windowed_traffic_counts


def test_thresholds_have_the_best_f1(spark, sf001):
    rows = defaultdict(list)
    for r in read_table(spark, sf001, "model_scores").filter("model like '%_binary'").collect():
        rows[r.run_id, r.model].append((r.label, r.probability[1]))
    found = {(r.run_id, r.model): r for r in m.tune_thresholds(spark, sf001).collect()}
    assert found.keys() == rows.keys()
    for key, pairs in rows.items():
        positives = sum(y == 1 for y, _ in pairs)
        best = max((2 * sum(y for y, s in pairs if s >= t) / (sum(s >= t for _, s in pairs) + positives), t) for t in {s for _, s in pairs})
        assert (found[key].f1, found[key].threshold) == pytest.approx(best)


def test_incidents_end_at_long_pauses(spark, sf001):
    report = evaluation.anomaly_report(read_table(spark, sf001, "model_scores"), read_table(spark, sf001, "model_classes"))
    times = defaultdict(list)
    for r in report.collect():
        times[r.run_id, r.model, r.type].append(r.time)
    want = Counter()
    for key, own in times.items():
        started = last = None
        for t in sorted(own):
            started = t if last is None or t - last > dt.timedelta(seconds=600) else started
            want[*key, started] += 1
            last = t
    assert {(r.run_id, r.model, r.type, r.started): r.requests for r in m.group_incidents(spark, sf001).collect()} == want


def test_lag_and_replays_by_hour(spark, sf001):
    raw = read_table(spark, sf001, "wire_messages")
    timed = wire.parse_event_time(wire.decode_envelope(raw, keep=["topic", "key", "value", "timestamp", "partition", "offset"]))
    lags, replays, seen = defaultdict(list), Counter(), set()
    for r in sorted(timed.filter("event_time is not null").collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        lags[hour].append((r.event_time - r.timestamp).total_seconds())
        own = (r.topic, r.key and bytes(r.key), bytes(r.value))
        replays[hour] += own in seen
        seen.add(own)
    got = {r.hour: (r.messages, r.replayed, r.min_lag, r.median_lag, r.max_lag) for r in m.replay_lag(spark, sf001).collect()}
    assert got.keys() == lags.keys()
    for h, own in lags.items():
        assert got[h] == pytest.approx((len(own), replays[h], min(own), median(own), max(own)))


def test_drift_counts_values_that_the_labelled_log_lacks(spark, sf001):
    known = {f: {r[0] for r in read_table(spark, sf001, "labelled_requests").select(f).distinct().collect()} for f in m.CATEGORICAL_FIELDS}
    total, unseen, values = Counter(), Counter(), defaultdict(set)
    for r in wire.wire_to_model_log(read_table(spark, sf001, "wire_messages")).collect():
        for f in known:
            key = (r.time.date(), f)
            total[key] += 1
            if r[f] is None or r[f] not in known[f]:
                unseen[key] += 1
                values[key] |= {r[f]} - {None}
    got = {(r.day, r.field): (r.requests, r.unseen_requests, r.unseen_values) for r in m.vocabulary_drift(spark, sf001).collect()}
    assert got == {k: (total[k], unseen[k], len(values[k])) for k in total}


def test_flags_by_client_sum_to_the_flagged_requests(spark, sf001, scratch):
    out = scratch("flags")
    flagged = score_log_batch(spark, sf001, out_dir=out).count()
    rows = m.flagged_by_client(spark, sf001, model_path=f"{out}/model").collect()
    assert sum(r.flagged for r in rows) == flagged
    assert len({(r.ip, r.hour) for r in rows}) == len(rows)


def test_bursts_follow_the_rule_over_the_whole_table(spark, sf001):
    errors = {r.window_start: r.errors for r in windowed_traffic_counts(spark, sf001).collect()}
    want = {}
    for t, n in errors.items():
        before = sum(errors.get(t - dt.timedelta(minutes=k), 0) for k in range(1, 61))
        if 60 * n > 3 * before:
            want[t] = (n, before / 60)
    assert {r.window_start: (r.errors, r.trailing_mean) for r in m.error_burst_windows(spark, sf001).collect()} == want
