"""Column helpers and the bucketed order helpers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.functions.columns import concat_skip_null, round_ratio
from fleetlens.functions.sequences import count_before, with_next


def test_round_ratio_half_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (-1, 8), (5, 0), (None, 3), (3, 24), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [1.01, 0.13, -0.13, None, None, 0.13, 0.67]


def test_round_ratio_places(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (5, 10)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d", 0)).collect()] == [0.0, 1.0, 1.0]
    assert [r[0] for r in df.select(round_ratio("n", "d", 6)).collect()] == [0.333333, 0.666667, 0.5]


def test_concat_skip_null(spark):
    df = spark.createDataFrame([("app", None), (None, "m"), (None, None), ("a", "b")], "p string, m string")
    assert [r[0] for r in df.select(concat_skip_null("p", "m")).collect()] == ["app", "m", None, "ab"]


def test_with_next_crosses_buckets(spark):
    random.seed(7)
    vals = sorted(random.sample(range(0, 5000), 600))
    df = spark.createDataFrame([("k", v) for v in vals] + [("j", 3), ("j", 900)], "g string, v long")
    out = with_next(df, ["g"], "v", [], F.floor(F.col("v") / 64)).collect()
    got = {(r.g, r.v): r.next_v for r in out}
    for a, b in zip(vals, vals[1:] + [None]):
        assert got[("k", a)] == b
    assert got[("j", 3)] == 900 and got[("j", 900)] is None


def test_count_before_matches_running_sum(spark):
    random.seed(3)
    rows = [("k", i // 7, i, random.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, day long, i long, flag int")
    out = {r.i: r.before for r in count_before(df, ["g"], ["i"], "flag", F.col("day")).collect()}
    run = 0
    for _, _, i, f in rows:
        assert out[i] == run
        run += f


def test_fleet_conf_sizes_partitions():
    from fleetlens.session import fleet_conf

    conf = fleet_conf(total_cores=1000)
    assert conf["spark.sql.shuffle.partitions"] == "3000"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert "spark.sql.shuffle.partitions" not in fleet_conf()


def test_hour_start_ignores_session_zone(spark):
    import datetime as dt

    from fleetlens.functions.columns import hour_start

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5),), (dt.datetime(2024, 3, 31, 23, 59, 59),)],
                               "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(hour_start("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2024, 3, 31, 23, 0)]
