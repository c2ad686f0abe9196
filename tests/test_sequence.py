"""Bucketed sequence operators against a plain Python walk, with buckets small enough
that keys span many of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wikilake.operators.sequence import sequence_lag, sequence_running_sum


def test_lag_position_and_running_sum(spark):
    rng = random.Random(7)
    # Made-up rows for the test: one key holds most of them.
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        rows.append((key, i * 3 + rng.randint(0, 2), rng.choice([None, "x", "y"]), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, o long, v string, f int")
    bucket = F.floor(F.col("o") / 7)
    got = sequence_lag(df, ["k"], ["o"], bucket, ["v", "o"], prefix="p_", position="pos")
    got = sequence_running_sum(got, ["k"], ["o"], bucket, "f", "run")
    result = {(r["k"], r["o"]): (r["p_v"], r["p_o"], r["pos"], r["run"]) for r in got.collect()}
    by_key = {}
    for k, o, v, f in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((o, v, f))
    for k, seq in by_key.items():
        run = 0
        for pos, (o, v, f) in enumerate(seq, start=1):
            run += f
            prev = seq[pos - 2] if pos > 1 else (None, None, None)
            assert result[(k, o)] == (prev[1], prev[0], pos, run), (k, o)


def test_rank_in_groups_matches_row_number(spark):
    from pyspark.sql import Window

    from wikilake.operators.topk import rank_in_groups

    rng = random.Random(3)
    # Made-up rows for the test: many ties on small values, one big group.
    rows = [(rng.choice(["g1", "g1", "g1", "g2"]), f"{rng.choice('abcde')}{i}", rng.choice([1, 1, 1, 2, 3, 50])) for i in range(800)]
    df = spark.createDataFrame(rows, "g string, article string, views long")
    got = {(r["g"], r["article"]): r["rank"] for r in rank_in_groups(df, ["g"]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("views").desc(), F.col("article").asc())
    exp = {(r["g"], r["article"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == exp
