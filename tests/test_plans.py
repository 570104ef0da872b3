"""Physical plans of the batch jobs: no Python on executors, no cartesian products,
top-k cut per task before the shuffle, and one shuffle for the per-artist path."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.functions.ranking import salted_join
from panelcast.operators.ratelimit import request_rate_audit
from panelcast.sources.tables import Tables

BATCH = ["growth_by_quintile", "artist_profile", "top_neighbors", "leaderboards", "cohort_weekly",
         "search_artists", "request_rate_audit", "listener_growth", "genre_growth", "band_listener_quantiles"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans_stay_on_the_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["top_neighbors", "leaderboards"])
def test_top_k_is_cut_before_the_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, sf001))


def test_per_artist_path_shuffles_once(spark, sf001):
    plan = _plan(jobs.listener_growth(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(artist_id), IsNotNull(snapshot_date)]" in plan or "IsNotNull(artist_id)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.listener_growth(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("playcount" not in s for s in scans)


def test_repeated_lookup_counts_in_full_before_it_is_broadcast(spark):
    lookup = spark.range(1000).select("id", F.col("id").alias("value"))
    big = spark.range(10_000).select((F.col("id") % 1000).alias("id"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # one copy of the lookup fits, all do not
        joined = salted_join(big, lookup, ["id"])
        assert "BroadcastHashJoin" not in _plan(joined) and "SortMergeJoin" in _plan(joined)
        assert joined.where("value = id").count() == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_only_small_tables_are_broadcast_at_run_time(spark, sf001):
    Tables(spark, sf001)
    for rows, broadcast in ((1_000, True), (200_000, False)):
        one, other = (spark.range(3_000_000).where(F.col("id") % (3_000_000 // rows) == 0).groupBy("id").agg(F.count("*").alias(n)) for n in "ab")
        joined = one.join(other, "id").agg(F.count("*").alias("n"))
        assert joined.collect()[0].n == rows and ("BroadcastHashJoin" in _plan(joined)) == broadcast


def test_larger_sides_computed_after_a_shuffle_are_not_broadcast(spark, sf001):
    Tables(spark, sf001)
    places = Window.partitionBy("group").orderBy("id")
    one, other = (spark.range(3_000_000).where(F.col("id") % 30 == 0).select("id", (F.col("id") % 1000).alias("group"))
                  .select("id", F.row_number().over(places).alias(n)) for n in "ab")
    joined = one.join(other, "id").agg(F.count("*").alias("n"), F.sum("a"), F.sum("b"))
    assert joined.collect()[0].n == 100_000 and "BroadcastHashJoin" not in _plan(joined)


def test_request_counts_are_not_gathered_into_few_tasks(spark):
    # Made-up requests of two clients.
    log = spark.range(5000).select(F.col("id").alias("request_id"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
                                   F.concat(F.lit("10.0.0."), F.col("id") % 2).alias("forwarded_for"), F.lit(None).cast("string").alias("real_ip"))
    counted = request_rate_audit(log, "salt")
    assert counted.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
