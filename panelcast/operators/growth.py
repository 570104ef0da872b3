"""Growth marts over the panel after its first global date (the DROP-FIRST window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import exact_mean, exact_ratio, pct_change, round_half_up
from ..functions.ranking import exact_quantiles, salted_join
from .entities import chart_position, genre_memberships, size_bands, with_size_band
from .panel import artist_window, series_endpoints


def listener_growth(panel: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Week-over-week change per artist, excluding the panel's first global date
    (``first``: a one-row ``_d0`` table, see ``panel.first_date``; else taken from ``panel``).

    The date filter runs before ``lag``, so each artist's first kept row has null
    changes; a gap is bridged (the previous kept row is compared, however old)."""
    first_date = first if first is not None else panel.agg(F.min("snapshot_date").alias("_d0"))
    kept = panel.crossJoin(F.broadcast(first_date)).where(F.col("snapshot_date") > F.col("_d0"))
    prev = F.lag("listeners").over(artist_window())
    return kept.select(
        "artist_id", "snapshot_date", "listeners", prev.alias("previous_listeners")).select(
        "artist_id", "snapshot_date", "listeners", "previous_listeners",
        (F.col("listeners") - F.col("previous_listeners")).alias("listener_delta"),
        pct_change("listeners", "previous_listeners").alias("_pct")).select(
        "artist_id", "snapshot_date", "listeners", "previous_listeners", "listener_delta",
        F.col("_pct").cast("double").alias("listener_pct_change"))


def _growth_rows(artists: DataFrame, panel: DataFrame, first: DataFrame | None) -> DataFrame:
    """listener_growth rows of artists present in ``artists``, with the exact 2-place change."""
    g = listener_growth(panel, first)
    return g.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")


def artist_growth_summary(artists: DataFrame, panel: DataFrame, charts: DataFrame,
                          first: DataFrame | None = None) -> DataFrame:
    """Per artist: endpoints, total growth and the mean of the rounded weekly changes
    over the DROP-FIRST window, with the size band (all dates) and best chart page."""
    rows = _growth_rows(artists, panel, first)
    per = rows.groupBy("artist_id").agg(
        F.min_by("listeners", "snapshot_date").alias("starting_count"),
        F.max_by("listeners", "snapshot_date").alias("ending_count"),
        exact_mean(F.col("listener_pct_change").cast("decimal(38,2)")).alias("_avg"),
        F.count(F.lit(1)).alias("weeks_tracked"))
    per = per.select(
        "artist_id", "starting_count", "ending_count",
        (F.col("ending_count") - F.col("starting_count")).alias("total_listener_delta"),
        pct_change("ending_count", "starting_count").cast("double").alias("total_pct_growth"),
        F.col("_avg").cast("double").alias("average_listener_pct"), "weeks_tracked")
    bands = size_bands(panel).select("artist_id", "size_band", "size_band_sort")
    chart = chart_position(artists, charts).select("artist_id", "artist_name", "min_page")
    return (per.join(chart, "artist_id").join(bands, "artist_id", "left")
            .select("artist_id", "artist_name", "size_band", "size_band_sort", "min_page", "starting_count",
                    "ending_count", "total_listener_delta", "total_pct_growth", "average_listener_pct",
                    "weeks_tracked"))


def band_weekly_growth(artists: DataFrame, panel: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Change of each size band's summed listeners, date over date (not a fixed panel)."""
    rows = _growth_rows(artists, panel, first)
    bands = size_bands(panel).select("artist_id", "size_band")
    per = rows.join(bands, "artist_id").groupBy("snapshot_date", "size_band").agg(
        F.sum("listeners").alias("total_listeners"), F.count(F.lit(1)).alias("artist_count"))
    prev = F.lag("total_listeners").over(Window.partitionBy("size_band").orderBy("snapshot_date"))
    out = per.withColumn("previous_total_listeners", prev)
    return out.select(
        "snapshot_date", "size_band", "total_listeners", "artist_count", "previous_total_listeners",
        (F.col("total_listeners") - F.col("previous_total_listeners")).alias("listener_delta"),
        pct_change("total_listeners", "previous_total_listeners").cast("double").alias("listener_pct_change"))


def genre_stats(genres: DataFrame, genre_artists: DataFrame, base: DataFrame) -> DataFrame:
    """Per genre: distinct members with history, mean latest listeners (0 places), mean
    plays per listener (2 places) and counts of small and large members."""
    members = genre_memberships(genre_artists, genres).select("genre_id", "genre", "artist_id")
    b = base.select("artist_id", "latest_listeners", "latest_playcount", "size_band_sort")
    j = members.join(b, "artist_id")
    ratio = exact_ratio("latest_playcount", "latest_listeners")
    out = j.groupBy("genre_id", "genre").agg(
        F.count(F.lit(1)).alias("artist_count"),
        exact_mean("latest_listeners").alias("_l"),
        exact_mean(ratio).alias("_r"),
        F.count_if(F.col("size_band_sort") >= config.SMALL_BAND_MAX_SORT + 1).alias("large_count"),
        F.count_if(F.col("size_band_sort") <= config.SMALL_BAND_MAX_SORT).alias("small_count"))
    return out.select("genre_id", "genre", "artist_count", round_half_up("_l", 0).alias("avg_listeners"),
                      round_half_up("_r", 2).alias("avg_plays_per_listener"), "large_count", "small_count")


def genre_growth(summary: DataFrame, genre_artists: DataFrame, genres: DataFrame,
                 min_weeks: int = config.MIN_WEEKS_FOR_GROWTH,
                 min_artists: int = config.MIN_ARTISTS_PER_GENRE) -> DataFrame:
    """Growth statistics for genres with at least ``min_artists`` artists tracked
    ``min_weeks`` or more; all rounded to 2 places."""
    s = summary.where(F.col("weeks_tracked") >= min_weeks).select(
        "artist_id", "total_pct_growth", "average_listener_pct", "ending_count")
    members = genre_memberships(genre_artists, genres).select("genre", "artist_id")
    j = members.join(s, "artist_id")
    stats = j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("artist_count"),
        exact_mean(F.col("total_pct_growth").cast("decimal(38,2)")).alias("_g"),
        exact_mean("average_listener_pct").alias("_w"),
        exact_mean("ending_count").alias("_l")).where(F.col("artist_count") >= min_artists)
    med = exact_quantiles(j.join(stats.select("genre"), "genre", "left_semi")
                          .withColumn("_v", F.col("total_pct_growth").cast("decimal(38,2)")),
                          "_v", ["genre"], [0.5], ["_m"])
    return stats.join(med.select("genre", "_m"), "genre", "left").select(
        "genre", "artist_count", round_half_up("_g", 2).alias("avg_total_pct_growth"),
        round_half_up("_m", 2).alias("median_total_pct_growth"),
        round_half_up("_w", 2).alias("avg_weekly_pct_change"), round_half_up("_l", 2).alias("avg_listeners"))


def similarity_network(edges: DataFrame, base: DataFrame) -> DataFrame:
    """Directed edges whose two ends both have history, labelled same_band or cross_band."""
    src = base.select("artist_id", "artist_name", F.col("size_band").alias("artist_size_band"))
    dst = base.select(F.col("artist_id").alias("similar_artist_id"),
                      F.col("size_band").alias("similar_artist_size_band"))
    e = edges.select(F.col("id").alias("edge_id"), "artist_id", "similar_artist_id", "similar_name",
                     "similarity_score").where(F.col("similar_artist_id").isNotNull())
    # A few very popular artists are the target of many edges.
    j = salted_join(e.join(src, "artist_id"), dst, ["similar_artist_id"], "inner")
    pair = F.when(F.col("artist_size_band") == F.col("similar_artist_size_band"), "same_band").otherwise("cross_band")
    return j.select("edge_id", "artist_id", "artist_name", "artist_size_band", "similar_artist_id",
                    "similar_name", "similar_artist_size_band", "similarity_score", pair.alias("pair_type"))


__all__ = ["listener_growth", "artist_growth_summary", "band_weekly_growth", "genre_stats", "genre_growth",
           "similarity_network", "series_endpoints", "with_size_band"]
