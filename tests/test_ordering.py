"""Two-level positions and running totals agree with a brute-force computation."""

import random

from pyspark.sql import functions as F

from loglens.operators.ordering import blocked_running_sum, with_positions, with_running_totals


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # One hot group holds a third of the rows; scores repeat (ties).
    rows = [(("hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"), rnd.randint(0, 200), i, rnd.randint(1, 5))
            for i in range(n)]
    return spark.createDataFrame(rows, "grp string, score int, uid long, w long").repartition(5)


def test_positions_match_brute_force(spark):
    df = _data(spark)
    got = with_positions(df, order=["score", "uid"], partition_by=["grp"], out_col="pos", partitions=7).toPandas()
    pdf = df.toPandas().sort_values(["grp", "score", "uid"])
    pdf["pos"] = pdf.groupby("grp").cumcount() + 1
    m = got.merge(pdf, on=["grp", "score", "uid", "w"], suffixes=("", "_bf"))
    assert len(m) == len(pdf) and (m["pos"] == m["pos_bf"]).all()


def test_global_positions_descending(spark):
    df = _data(spark)
    got = with_positions(df, order=[F.col("score").desc(), F.col("uid")], out_col="pos", start=0).toPandas()
    pdf = df.toPandas().sort_values(["score", "uid"], ascending=[False, True]).reset_index(drop=True)
    pdf["pos"] = range(len(pdf))
    m = got.merge(pdf, on=["uid"], suffixes=("", "_bf"))
    assert (m["pos"] == m["pos_bf"]).all() and sorted(got["pos"]) == list(range(len(pdf)))


def test_running_totals_match_brute_force(spark):
    df = _data(spark)
    got = with_running_totals(df, order=["score", "uid"], sums={"below": "w"}, partition_by=["grp"],
                              inclusive=False, partitions=6).toPandas()
    pdf = df.toPandas().sort_values(["grp", "score", "uid"])
    pdf["below"] = pdf.groupby("grp")["w"].cumsum() - pdf["w"]
    m = got.merge(pdf, on=["uid"], suffixes=("", "_bf"))
    assert len(m) == len(pdf) and (m["below"] == m["below_bf"]).all()


def test_blocked_running_sum_splits_hot_group(spark):
    df = _data(spark)
    got = blocked_running_sum(df, ["grp"], "uid", "w", "total", block_size=64).toPandas()
    pdf = df.toPandas().sort_values(["grp", "uid"])
    pdf["total"] = pdf.groupby("grp")["w"].cumsum()
    m = got.merge(pdf, on=["uid"], suffixes=("", "_bf"))
    assert len(m) == len(pdf) and (m["total"] == m["total_bf"]).all()


def test_null_group_keys_are_kept(spark):
    df = spark.createDataFrame([(None, 1, 1), (None, 2, 2), ("a", 1, 3)], "grp string, score int, uid long")
    got = {r.uid: r.pos for r in with_positions(df, ["score"], ["grp"], "pos").collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_range_partitions_follow_the_input(spark, scratch):
    from loglens.operators.ordering import planned_partitions
    spark.range(100_000).selectExpr("id", "uuid() as text").write.parquet(path := scratch("ranges"))
    stored = spark.read.parquet(path)
    assert planned_partitions(stored) == 8
    assert planned_partitions(stored, target_bytes=100_000) > 2 * planned_partitions(stored, target_bytes=300_000) > 16
    assert planned_partitions(spark.createDataFrame([], "id long"), target_bytes=1) == 8
