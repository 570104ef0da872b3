"""Analyses behind the published findings: do small artists grow faster than large ones?"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from .. import config
from ..functions.numeric import exact_mean, exact_ratio, round_half_up
from ..functions.ranking import (checkpointed, exact_quantiles, global_row_number, ntile_from_row_number,
                                 sorted_array_quantile)
from ..functions.text import matches_denylist, require_pattern


def band_engagement(base: DataFrame) -> DataFrame:
    """Per size band: mean plays per listener (2 places), mean listeners (0 places), artists."""
    ratio = exact_ratio("latest_playcount", "latest_listeners")
    out = base.groupBy("size_band").agg(exact_mean(ratio).alias("_r"), exact_mean("latest_listeners").alias("_l"),
                                        F.count(F.lit(1)).alias("artists"))
    return out.select("size_band", round_half_up("_r", 2).alias("avg_plays_per_listener"),
                      round_half_up("_l", 0).alias("avg_listeners"), "artists")


def band_listener_quantiles(base: DataFrame) -> DataFrame:
    """Per size band: interpolated p25, median, p75 and p90 of latest listeners, unrounded."""
    q = exact_quantiles(base, "latest_listeners", ["size_band"], [0.25, 0.5, 0.75, 0.9],
                        ["p25", "median", "p75", "p90"])
    return base.select("size_band").distinct().join(q, "size_band", "left").select(
        "size_band", *[F.col(c).cast("double").alias(c) for c in ("p25", "median", "p75", "p90")])


def band_ratio_quantiles(base: DataFrame) -> DataFrame:
    """Per size band: p25, median and p75 of plays per listener, 2 places (null without values)."""
    r = base.withColumn("_ratio", exact_ratio("latest_playcount", "latest_listeners"))
    q = exact_quantiles(r, "_ratio", ["size_band"], [0.25, 0.5, 0.75], ["p25", "median", "p75"])
    return base.select("size_band").distinct().join(q, "size_band", "left").select(
        "size_band", *[round_half_up(c, 2).alias(c) for c in ("p25", "median", "p75")])


def growth_by_quintile(panel: DataFrame, series_start: dt.date = config.SERIES_START, tiles: int = 5,
                       min_weeks: int = 0) -> DataFrame:
    """Series growth by equal-count tile of starting listeners (tile 1 = smallest).

    Per artist over the series window: start, end and weeks; zero starts are dropped and
    ``min_weeks`` applies before tiling.  Tiles are cut on (start, artist_id) with exact
    global row numbers; growth is aggregated unrounded, then rounded to 2 places."""
    rows = panel.where(F.col("snapshot_date") >= F.lit(series_start))
    per = rows.groupBy("artist_id").agg(
        F.min_by("listeners", "snapshot_date").alias("start"),
        F.max_by("listeners", "snapshot_date").alias("end"),
        F.count(F.lit(1)).alias("weeks"))
    per = per.where((F.col("start") > 0) & (F.col("weeks") >= min_weeks))
    per = checkpointed(per.withColumn("growth", exact_ratio(F.col("end") - F.col("start"), "start", 100)))
    numbered = global_row_number(per, ["start", "artist_id"], (), "_rn")
    total = per.agg(F.count(F.lit(1)).alias("_n"))
    tiled = numbered.crossJoin(F.broadcast(total)).withColumn(
        "listener_quintile", ntile_from_row_number(F.col("_rn"), F.col("_n"), tiles))
    stats = tiled.groupBy("listener_quintile").agg(
        F.count(F.lit(1)).alias("artists"), F.min("start").alias("band_min"), F.max("start").alias("band_max"),
        exact_mean("growth").alias("_avg"))
    q = exact_quantiles(tiled, "growth", ["listener_quintile"], [0.5, 0.9], ["_med", "_p90"])
    return stats.join(q.drop("n"), "listener_quintile", "left").select(
        F.col("listener_quintile").cast("int"), "artists", "band_min", "band_max",
        round_half_up("_avg", 2).alias("avg_pct_growth"), round_half_up("_med", 2).alias("median_pct_growth"),
        round_half_up("_p90", 2).alias("p90_pct_growth"))


def report_quintiles(panel: DataFrame, series_start: dt.date = config.SERIES_START,
                     min_weeks: int = config.MIN_WEEKS_FOR_GROWTH) -> DataFrame:
    """The published quintile table: ``growth_by_quintile`` over artists with ``min_weeks``
    or more series weeks."""
    t = growth_by_quintile(panel, series_start, 5, min_weeks)
    return t.select(F.col("listener_quintile").alias("quintile"), F.col("artists").alias("artist_count"),
                    "band_min", "band_max", "avg_pct_growth", "median_pct_growth", "p90_pct_growth")


def band_growth(summary: DataFrame, min_weeks: int = config.MIN_WEEKS_FOR_GROWTH) -> DataFrame:
    """Per size band, over artists tracked ``min_weeks`` or more: mean, median and p90 of
    the already rounded total growth, each rounded to 2 places."""
    s = summary.where(F.col("weeks_tracked") >= min_weeks).withColumn(
        "_g", F.col("total_pct_growth").cast("decimal(38,2)"))
    stats = s.groupBy("size_band", "size_band_sort").agg(F.count(F.lit(1)).alias("artist_count"),
                                                         exact_mean("_g").alias("_avg"))
    q = exact_quantiles(s, "_g", ["size_band"], [0.5, 0.9], ["_med", "_p90"])
    return stats.join(q.drop("n"), "size_band", "left").select(
        "size_band", "size_band_sort", "artist_count", round_half_up("_avg", 2).alias("avg_pct_growth"),
        round_half_up("_med", 2).alias("median_pct_growth"), round_half_up("_p90", 2).alias("p90_pct_growth"))


def band_growth_trend(weekly: DataFrame) -> DataFrame:
    """``band_weekly_growth`` without the previous total, by band label then date."""
    return weekly.select("size_band", "snapshot_date", "total_listeners", "artist_count", "listener_delta",
                         "listener_pct_change").orderBy("size_band", "snapshot_date")


def _small_grower_candidates(summary: DataFrame, min_weeks: int, start_floor: int) -> DataFrame:
    return summary.where((F.col("size_band_sort") <= config.SMALL_BAND_MAX_SORT)
                         & (F.col("weeks_tracked") >= min_weeks) & (F.col("starting_count") > start_floor))


def _top_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``position``: a global top-k
    (each task keeps its own top n, then n rows are merged), never a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def fastest_small_growers(summary: DataFrame, n: int = 25, min_weeks: int = config.MIN_WEEKS_FOR_GROWTH,
                          start_floor: int = config.FAST_GROWER_START_FLOOR) -> DataFrame:
    """Fastest growers below 250k starting listeners with real audiences and enough weeks."""
    c = _small_grower_candidates(summary, min_weeks, start_floor)
    top = _top_n(c, [F.desc_nulls_last("total_pct_growth"), F.asc("artist_id")], n)
    return top.select("position", "artist_id", "artist_name", "min_page",
                      F.col("starting_count").alias("listeners_start"), F.col("ending_count").alias("listeners_latest"),
                      "total_listener_delta", "total_pct_growth",
                      F.col("average_listener_pct").alias("avg_weekly_pct_change"), "weeks_tracked")


def report_top_growers(summary: DataFrame, pattern: str, n: int = 10,
                       min_weeks: int = config.MIN_WEEKS_FOR_GROWTH,
                       start_floor: int = config.FAST_GROWER_START_FLOOR) -> DataFrame:
    """Top small fast growers for the report; unsafe names are redacted but keep their place."""
    require_pattern(pattern)
    c = _small_grower_candidates(summary, min_weeks, start_floor)
    top = _top_n(c, [F.desc_nulls_last("total_pct_growth"), F.asc("artist_id")], n)
    name = F.when(matches_denylist("artist_name", pattern), F.lit("[redacted]")).otherwise(F.col("artist_name"))
    return top.select("position", "artist_id", name.alias("artist_name"), "starting_count", "ending_count",
                      "total_pct_growth")


def genre_growth_ranking(growth: DataFrame) -> DataFrame:
    """All qualifying genres from slowest to fastest median growth.  The input has one
    row per genre of a bounded vocabulary, so a plain ordered window is cheap."""
    w = Window.orderBy(F.asc_nulls_first("median_total_pct_growth"), F.asc("genre"))
    return growth.select(F.row_number().over(w).cast("int").alias("position"), "genre", "artist_count",
                         "avg_total_pct_growth", "median_total_pct_growth", "avg_weekly_pct_change", "avg_listeners")


def report_top_genres(growth: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` qualifying genres with the highest median growth."""
    top = _top_n(growth, [F.desc_nulls_last("median_total_pct_growth"), F.asc("genre")], n)
    return top.select("position", "genre", "artist_count", "median_total_pct_growth")


def report_summary(summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Artists with growth, their longest tracking and the latest raw snapshot date."""
    a = summary.agg(F.count(F.lit(1)).alias("artist_count"), F.max("weeks_tracked").alias("weeks_tracked"))
    b = snapshots.agg(F.max("snapshot_date").alias("latest_snapshot"))
    return a.crossJoin(b)


def approx_listener_percentile(panel: DataFrame, resolution: int = 10_000,
                               relative_error: float = 1e-5) -> DataFrame:
    """Global percentile of latest listeners from one quantile sketch, for populations too
    large to sort.  ``resolution`` evenly spaced quantiles (a bounded list) become
    bucket bounds; a value's percentile is the share of bounds below it, rescaled to
    (r - 1) / (N - 1).  Equal values share a percentile and larger values never get a
    smaller one; the error is about 1.5 / resolution plus the sketch error, under 0.001."""
    spark = panel.sparkSession
    latest = panel.groupBy("artist_id").agg(F.max_by("listeners", "snapshot_date").alias("latest_listeners"))
    probs = [(i + 0.5) / resolution for i in range(resolution)]
    stats = latest.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("latest_listeners", probs, int(1 / relative_error)).alias("qs")).first()
    n = stats["n"]
    qsorted = sorted(float(q) for q in (stats["qs"] or []))
    uniq = sorted(set(qsorted))
    # Bound j (1-based): how many sketch quantiles lie strictly below it, and at or below it.
    rows = [(j, u, bisect.bisect_left(qsorted, u), bisect.bisect_right(qsorted, u))
            for j, u in enumerate(uniq, start=1)]
    bounds = spark.createDataFrame(rows, "_b int, _bound double, _lt int, _le int")
    splits = [float("-inf")] + uniq + [float("inf")]
    values = latest.withColumn("_v", F.col("latest_listeners").cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bd").transform(values) \
        .withColumn("_b", F.col("_bd").cast("int"))
    j = bucketed.join(F.broadcast(bounds), "_b", "left")
    below = F.coalesce(F.when(F.col("_v") == F.col("_bound"), F.col("_lt")).otherwise(F.col("_le")), F.lit(0))
    share = below / F.lit(float(max(len(qsorted), 1)))
    pr = F.lit(0.0) if n <= 1 else F.least(F.lit(1.0), share * F.lit(n / (n - 1)))
    return j.select("artist_id", "latest_listeners", F.round(pr, 4).alias("listener_percentile"))


def approx_band_quantiles(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per size band, approximate p25, median, p75 and p90 of latest listeners from a
    mergeable sketch (``percentile_approx``): each is a real value whose rank is within
    n / ``accuracy`` of the exact one, and a band of any size costs one sketch."""
    q = base.groupBy("size_band").agg(F.percentile_approx("latest_listeners", [0.25, 0.5, 0.75, 0.9], accuracy)
                                      .alias("_q"))
    return q.select("size_band", *[F.col("_q")[i].cast("double").alias(c)
                                   for i, c in enumerate(("p25", "median", "p75", "p90"))])


def neighbor_growth_gap(profile: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Does network position predict growth?  Per artist with series growth: how many of its
    top neighbours have growth, their median growth, and the artist's growth minus that
    median (2 places; null without such neighbours).  A neighbour list holds at most k
    artists, so each median is over a bounded, sorted array."""
    own = profile.where(F.col("total_pct_growth").isNotNull()).select(
        "artist_id", "size_band", "total_pct_growth")
    nb = neighbors.where(F.col("total_pct_growth").isNotNull()).select(
        "artist_id", F.col("total_pct_growth").cast("decimal(20,2)").alias("_g"))
    agg = nb.groupBy("artist_id").agg(F.count(F.lit(1)).alias("neighbor_count"),
                                      F.array_sort(F.collect_list("_g")).alias("_vals"))
    med = sorted_array_quantile(F.col("_vals"), F.col("neighbor_count"), 50)
    j = own.join(agg.select("artist_id", "neighbor_count", med.alias("neighbor_median_growth")), "artist_id", "left")
    gap = (F.col("total_pct_growth").cast("decimal(20,2)")
           - F.col("neighbor_median_growth").cast("decimal(20,2)")).cast("double")
    return j.select("artist_id", "size_band", "total_pct_growth",
                    F.coalesce("neighbor_count", F.lit(0)).cast("bigint").alias("neighbor_count"),
                    "neighbor_median_growth", F.round(gap, 2).alias("growth_gap"))
