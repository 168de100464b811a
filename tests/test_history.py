import datetime as dt

from lakegraph.operators.history import latest_by_key, validity_intervals


def ts(h):
    return dt.datetime(2026, 9, 1, h)


def test_latest_by_key_nulls_last_and_tie_break(spark):
    df = spark.createDataFrame(
        [("k", ts(1), 1), ("k", ts(2), 2), ("k", ts(2), 3), ("k", None, 4), ("j", None, 5)],
        "key string, t timestamp, tb int",
    )
    got = {r.key: r.tb for r in latest_by_key(df, ["key"], "t", tie_break=["tb"]).collect()}
    assert got == {"k": 3, "j": 5}


def test_latest_by_key_keeps_rank_column_when_named(spark):
    df = spark.createDataFrame([("k", ts(1))], "key string, t timestamp")
    out = latest_by_key(df, ["key"], "t", rank_column="row_num")
    assert out.columns[-1] == "row_num" and out.first()["row_num"] == 1


def test_validity_intervals_ties_share_interval(spark):
    df = spark.createDataFrame(
        [("k", ts(1), "a"), ("k", ts(2), "b"), ("k", ts(2), "c"), ("k", ts(2), "c"), ("k", None, "d"),
         ("k", ts(5), "e")],
        "key string, t timestamp, v string",
    )
    got = sorted((r.v, r.valid_to, r.is_current) for r in validity_intervals(df, ["key"], "t").collect())
    assert got == [("a", ts(2), False), ("b", ts(5), False), ("c", ts(5), False), ("e", None, True)]
