"""Scalable ranks, tiles and quantiles equal Spark's single-partition built-ins."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.functions.ranking import exact_quantiles, global_row_number, ntile_from_row_number, percent_rank


def _data(spark, n=1500, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8, 13, 100]),
             rnd.random() * 1000) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g string, v long, x double").repartition(7)


def test_percent_rank_equals_builtin(spark):
    df = _data(spark)
    got = percent_rank(df, "v", ["g"], "pr").select("id", "pr")
    want = df.where("v is not null").select(
        "id", F.round(F.percent_rank().over(Window.partitionBy("g").orderBy("v")), 4).alias("pr2"))
    assert got.join(want, "id", "left").where("not (pr <=> pr2)").count() == 0


def test_global_row_number_and_ntile(spark):
    df = _data(spark)
    got = global_row_number(df, ["x", "id"], (), "rn")
    n = df.count()
    tiles = got.select("id", ntile_from_row_number(F.col("rn"), F.lit(n), 5).alias("t"))
    want = df.select("id", F.ntile(5).over(Window.orderBy("x", "id")).alias("t2"))
    assert tiles.join(want, "id").where("t != t2").count() == 0
    sizes = [r[0] for r in tiles.groupBy("t").count().orderBy("t").select("count").collect()]
    assert sizes == [300, 300, 300, 300, 300]


def test_ntile_gives_extra_rows_to_first_tiles(spark):
    n = 21732
    df = spark.range(1, n + 1).select(ntile_from_row_number(F.col("id"), F.lit(n), 5).alias("t"))
    sizes = [r[1] for r in df.groupBy("t").count().orderBy("t").collect()]
    assert sizes == [4347, 4347, 4346, 4346, 4346]


def test_exact_quantiles_interpolate_like_numpy(spark):
    df = _data(spark)
    q = exact_quantiles(df, "x", ["g"], [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]).collect()
    pdf = df.toPandas()
    for r in q:
        vals = pdf[pdf.g == r.g].x.to_numpy()
        want = np.quantile(vals, [0.25, 0.5, 0.75, 0.9])
        assert np.allclose([float(r.p25), float(r.p50), float(r.p75), float(r.p90)], want, atol=1e-6)
        assert r.n == len(vals)


def test_exact_quantiles_survive_a_hot_group(spark):
    # One group holding most rows, with a repeated value.
    rows = [(i, "hot" if i % 10 else "cold", float(i % 37)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, x double").repartition(5)
    got = {r.g: float(r.m) for r in exact_quantiles(df, "x", ["g"], [0.5], ["m"]).collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("x", 0.5).alias("m")).collect()}
    assert got == want


def test_salted_join_with_hot_values(spark):
    import panelcast.functions.ranking as R
    rows = [(i, "x", None if i % 50 == 7 else 0 if i % 3 == 0 else i % 40) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = R.salted_join(df, R.value_counts_with_rank(df, "v", ["g"]), ["g", "v"])
    assert got.count() == 900
    assert got.where("v is null and _less is not null").count() == 0
    want = df.where("v is not null").select(
        "id", F.rank().over(Window.partitionBy("g").orderBy("v")).alias("r"), F.count("*").over(Window.partitionBy("g")).alias("n"))
    both = got.join(want, "id")
    assert both.count() == want.count() and both.where("_less + 1 != r or _total != n").count() == 0


def test_weighted_quantiles_equal_those_of_repeated_rows(spark):
    rows = [("a", float(i % 11), i % 4 + 1) for i in range(60)] + [("b", 5.0, 1), ("c", None, 9)]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    each = df.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))
    ask = ["g"], [0.1, 0.5, 0.75], ["p10", "p50", "p75"]
    got = exact_quantiles(df, "x", *ask, weight="w").orderBy("g").collect()
    assert got == exact_quantiles(each, "x", *ask).orderBy("g").collect()
    assert [r.g for r in got] == ["a", "b"] and got[0].n == sum(r[2] for r in rows if r[0] == "a")
