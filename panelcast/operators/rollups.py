"""Long-panel rollups and breakdowns: months, weeks of coverage, growth patterns, countries and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import exact_mean, pct_change, round_half_up, round_ratio
from ..functions.ranking import exact_quantiles
from .entities import genre_memberships, size_bands
from .loads import week_sunday
from .serving import cohort_weekly

SMALL_BANDS = 4  # size_band_sort of the largest band that counts as small


def monthly_rollup(artists: DataFrame, panel: DataFrame) -> DataFrame:
    """Month-end listeners per artist and per size band, with the change since the scope's previous month.

    An artist without a row in a month is absent from it, and the next change spans the gap."""
    known = panel.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    ends = known.groupBy("artist_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.max_by("listeners", "snapshot_date").alias("listeners"))
    each = ends.join(size_bands(known).select("artist_id", "size_band"), "artist_id")
    bands = each.groupBy("size_band", "month").agg(F.sum("listeners").alias("listeners"), F.count("*").alias("artist_count"))
    columns = ["scope", "scope_key", "size_band", "month", "listeners", "artist_count"]
    both = (each.withColumns({"scope": F.lit("artist"), "scope_key": F.col("artist_id").cast("string"),
                              "artist_count": F.lit(1).cast("bigint")}).select(columns)
            .union(bands.withColumns({"scope": F.lit("size_band"), "scope_key": F.col("size_band")}).select(columns)))
    previous = F.lag("listeners").over(Window.partitionBy("scope", "scope_key").orderBy("month"))
    return both.withColumn("previous_listeners", previous).select(
        *columns, "previous_listeners", (F.col("listeners") - F.col("previous_listeners")).alias("listener_delta"),
        pct_change("listeners", "previous_listeners").cast("double").alias("listener_pct_change"))


def genre_weekly_cohorts(artists: DataFrame, ranked_genres: DataFrame, series: DataFrame,
                         min_size: int = config.MIN_COHORT_SIZE) -> DataFrame:
    """``cohort_weekly`` per primary genre over all artists, whenever their series starts."""
    members = (ranked_genres.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
               .where("primary_genre is not null")
               .select("artist_id", F.lit("genre").alias("cohort_type"), F.col("primary_genre").alias("cohort_key")))
    return cohort_weekly(members, series, min_size).drop("cohort_type").withColumnRenamed("cohort_key", "genre")


def country_growth(summary: DataFrame, country_artists: DataFrame, countries: DataFrame,
                   min_weeks: int = config.MIN_WEEKS_FOR_GROWTH) -> DataFrame:
    """Growth of the artists popular in each country, tracked for ``min_weeks`` or more."""
    s = summary.where(F.col("weeks_tracked") >= min_weeks).select(
        "artist_id", "size_band_sort", "ending_count", F.col("total_pct_growth").cast("decimal(38,2)").alias("_growth"))
    named = countries.select(F.col("id").alias("country_id"), "country")
    rows = country_artists.select("country_id", "artist_id").distinct().join(s, "artist_id").join(named, "country_id")
    stats = rows.groupBy("country_id", "country").agg(
        F.count("*").alias("artist_count"), F.count_if(F.col("size_band_sort") <= SMALL_BANDS).alias("small_count"),
        exact_mean("_growth").alias("_mean"), exact_mean("ending_count").alias("_listeners"))
    median = exact_quantiles(rows, "_growth", ["country_id"], [0.5], ["_median"]).select("country_id", "_median")
    return stats.join(median, "country_id", "left").select(
        "country_id", "country", "artist_count", "small_count", round_half_up("_mean", 2).alias("avg_total_pct_growth"),
        round_half_up("_median", 2).alias("median_total_pct_growth"), round_half_up("_listeners", 2).alias("avg_listeners"))


def size_effect_by_genre(summary: DataFrame, genre_artists: DataFrame, genres: DataFrame, min_artists: int = 50,
                         min_weeks: int = config.MIN_WEEKS_FOR_GROWTH) -> DataFrame:
    """Median growth of small and of large artists within each genre, and the gap between the two."""
    s = summary.where((F.col("weeks_tracked") >= min_weeks) & F.col("total_pct_growth").isNotNull()).select(
        "artist_id", (F.col("size_band_sort") <= SMALL_BANDS).alias("small"),
        F.col("total_pct_growth").cast("decimal(38,2)").alias("_growth"))
    rows = genre_memberships(genre_artists, genres).select("genre", "artist_id").join(s, "artist_id")
    counts = rows.groupBy("genre").agg(F.count_if("small").alias("small_count"), F.count_if(~F.col("small")).alias("large_count"))
    counts = counts.where(F.col("small_count") + F.col("large_count") >= min_artists)
    medians = exact_quantiles(rows, "_growth", ["genre", "small"], [0.5], ["_median"]).groupBy("genre").agg(
        F.max(F.when(F.col("small"), F.col("_median"))).alias("_small"),
        F.max(F.when(~F.col("small"), F.col("_median"))).alias("_large"))
    return counts.join(medians, "genre", "left").select(
        "genre", "small_count", "large_count", round_half_up("_small", 2).alias("small_median_growth"),
        round_half_up("_large", 2).alias("large_median_growth"),
        round_half_up(F.col("_small") - F.col("_large"), 2).alias("growth_gap"))


def weekly_panel_coverage(snapshots: DataFrame) -> DataFrame:
    """Per Sunday week from the first to the last: artists present, entering, last seen and missing.

    An artist is missing in a week between its first and its last one without a snapshot."""
    seen = snapshots.select("artist_id", week_sunday("snapshot_date").alias("week")).dropna().distinct()
    spans = seen.groupBy("artist_id").agg(F.min("week").alias("first"), F.max("week").alias("last"), F.count("*").alias("n"))
    events = (seen.groupBy("week").agg(F.count("*").alias("present"))
              .join(spans.groupBy(F.col("first").alias("week")).agg(F.count("*").alias("entered")), "week", "left")
              .join(spans.groupBy(F.col("last").alias("week")).agg(F.count("*").alias("last_seen")), "week", "left"))
    weeks = (events.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null")
             .select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week")))
    filled = weeks.join(events, "week", "left").fillna(0)
    # One row per week is left, so running sums over all of them stay small.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alive = F.sum("entered").over(so_far) - F.sum("last_seen").over(so_far) + F.col("last_seen")
    return filled.select("week", "present", "entered", "last_seen", (alive - F.col("present")).alias("missing"),
                         (F.col("present") == 0).alias("missed_run"))


def growth_patterns(series: DataFrame, min_weeks: int = 6) -> DataFrame:
    """When each artist gained most, and whether its growth speeds up: a single spike or lasting momentum."""
    # One artist has at most one row per week, so its window stays small.
    rows = series.withColumn("changes", F.count("*").over(Window.partitionBy("artist_id")) - 1).where(
        (F.col("changes") >= min_weeks - 1) & (F.col("week_number") > 1))
    half, place = F.floor(F.col("changes") / 2), F.col("week_number") - 1
    change, gain = F.col("listener_pct_change").cast("decimal(38,2)"), F.when(F.col("listener_delta") > 0, F.col("listener_delta"))
    per = rows.groupBy("artist_id", "changes").agg(
        F.min_by("snapshot_date", F.when(gain.isNotNull(), F.struct(-gain, "snapshot_date"))).alias("peak_date"),
        F.max(gain).alias("_peak"), F.sum(gain).alias("_gains"),
        exact_mean(F.when(place <= half, change)).alias("_early"),
        exact_mean(F.when(place > F.col("changes") - half, change)).alias("_late"))
    early, late = F.col("early_pct_change"), F.col("late_pct_change")
    return per.select(
        "artist_id", "changes", "peak_date", round_ratio("_peak", "_gains", 4, scale=1).cast("double").alias("peak_share"),
        round_half_up("_early", 2).alias("early_pct_change"), round_half_up("_late", 2).alias("late_pct_change")).withColumn(
        "pattern", F.when(late > early, "accelerating").when(late < early, "decelerating").when(late == early, "even"))
