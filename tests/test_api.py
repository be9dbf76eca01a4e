"""Small public helpers: topic options, the job runner, checkpoint folders."""

import pytest

from loglens.__main__ import resolve
from loglens.plans import logs
from loglens.session import checkpoint_root, scratch_path
from loglens.sources.topic import kafka_source_options, read_topic


def test_kafka_options_start_from_earliest():
    opts = kafka_source_options("broker:9092", "access-log", max_offsets_per_trigger=500)
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "access-log"
    assert opts["maxOffsetsPerTrigger"] == "500" and opts["kafka.bootstrap.servers"] == "broker:9092"


def test_message_folder_cannot_seek(spark):
    with pytest.raises(ValueError):
        read_topic(spark, folder="/nowhere", starting_offsets="latest")
    with pytest.raises(ValueError):
        read_topic(spark)


def test_runner_resolves_jobs_under_plans_and_streaming():
    assert resolve("plans.logs.parse_access_log") is logs.parse_access_log
    with pytest.raises(SystemExit):
        resolve("os.path.join")


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
