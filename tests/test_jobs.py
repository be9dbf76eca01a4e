"""Jobs without reference SQL, checked by round trips and by their laws on the given tables."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators import parsing, wire
from loglens.plans import logs, training
from loglens.sources.tables import read_table
from loglens.streaming import jobs as streams


def test_published_messages_decode_back_to_the_parsed_fields(spark, sf001):
    published = logs.publish_log_to_topic(spark, sf001)
    parsed = parsing.parse_wire_events(read_table(spark, sf001, "log_lines"))
    assert published.count() == parsed.count()
    sample = published.orderBy("line_id").limit(200).collect()
    by_id = {r.line_id: r for r in parsed.collect()}
    for r in sample:
        assert r.key.decode() == str(r.line_id)
        msg = json.loads(r.value.decode())
        assert list(msg) == ["ip_address", "date_time", "request_type", "request_arg", "status_code",
                             "response_size", "referrer", "user_agent"]
        p = by_id[r.line_id]
        assert msg == {k: p[k] for k in msg}


def test_stream_to_topic_equals_batch_publish(spark, sf001):
    streamed = streams.stream_log_to_topic(spark, sf001)
    batch = wire.encode_events(parsing.parse_wire_events(read_table(spark, sf001, "log_lines")), "line_id")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_paths_agree_and_model_round_trip_is_exact(spark, sf001):
    parity = logs.training_wire_feature_parity(spark, sf001).first()
    rows = read_table(spark, sf001, "labelled_requests").count()
    assert parity.rows_differing == 0 and parity.rows_compared + parity.rows_unparsed == rows
    trip = training.model_round_trip(spark, sf001).first()
    assert (trip.rows_scored, trip.rows_differing) == (rows, 0)


def test_parity_runs_each_path_once_per_row(spark, sf001, scratch):
    first = read_table(spark, sf001, "labelled_requests").limit(1)
    odd = [first, first, first.withColumn("size", F.lit(None).cast("bigint")), first.withColumn("path", F.lit('/a"b')),
           first.withColumn("referrer", F.lit("a\u0000b")), first.withColumn("path", F.lit("/a HTTP/1.0 b"))]
    folder = scratch("odd-requests")
    reduce(DataFrame.unionByName, odd).write.parquet(f"{folder}/labelled_requests.parquet")
    found = logs.training_wire_feature_parity(spark, folder)
    assert tuple(found.first()) == (5, 1, 0)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_order_by_time_laws(spark, sf001):
    ranked = logs.order_by_time(spark, sf001)
    pdf = ranked.toPandas().sort_values("position")
    assert list(pdf.position) == list(range(1, len(pdf) + 1))
    assert pdf.time.is_monotonic_increasing
    original = read_table(spark, sf001, "labelled_requests")
    assert sorted(ranked.drop("position").collect()) == sorted(original.collect())


def test_scored_log_is_a_subset_of_parsed_requests(spark, sf001):
    flagged = training.score_log_batch(spark, sf001)
    parsed = parsing.parsed_requests(read_table(spark, sf001, "log_lines"))
    assert flagged.join(parsed, "line_id", "left_anti").count() == 0
    assert flagged.filter(F.col("prediction") != 1.0).count() == 0
    assert flagged.select("line_id").distinct().count() == flagged.count()


def test_scoring_with_a_saved_artifact(spark, sf001, scratch):
    _, path = training.train_model(spark, sf001, "rf_binary", scratch("model"))
    a = training.score_log_batch(spark, sf001, model_path=path)
    b = training.score_log_batch(spark, sf001, model_path=path)
    assert sorted(a.collect()) == sorted(b.collect())
    scored = training.score_batch(spark, sf001, model_path=path)
    assert scored.count() == read_table(spark, sf001, "labelled_requests").count()
