"""Per-artist attributes: names, slugs, size bands, percentiles, chart position, genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.ranking import percent_rank
from ..functions.text import matches_denylist, normalize_name, require_pattern, slug
from .panel import series_endpoints


def normalized_names(artists: DataFrame) -> DataFrame:
    """``id, name_norm``: the trimmed, accent-free, lower-case search key."""
    return artists.select("id", normalize_name("name").alias("name_norm"))


def redacted_names(artists: DataFrame, pattern: str) -> DataFrame:
    """``id, is_display_safe, display_name``: names matching the denylist show '[redacted]'."""
    require_pattern(pattern)
    safe = ~matches_denylist("name", pattern)
    return artists.select("id", safe.alias("is_display_safe"),
                          F.when(safe, F.col("name")).otherwise(F.lit("[redacted]")).alias("display_name"))


def artist_slugs(artists: DataFrame, pattern: str) -> DataFrame:
    """``id, slug``: public URL slug from id and normalised name; unsafe names are hidden."""
    safe = ~matches_denylist("name", pattern)
    return artists.select("id", slug("id", normalize_name("name"), safe).alias("slug"))


def size_band_columns(starting: Column | str) -> tuple[Column, Column]:
    """(size_band, size_band_sort) from starting listeners, lower bounds inclusive."""
    s = F.col(starting) if isinstance(starting, str) else starting
    label, sort = None, None
    for i, (name, lower) in reversed(list(enumerate(config.SIZE_BANDS, start=1))):
        cond = s >= lower if lower > 0 else s.isNotNull()
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        sort = F.when(cond, F.lit(i)) if sort is None else sort.when(cond, F.lit(i))
    return label, sort


def with_size_band(df: DataFrame, starting: str = "starting_listeners") -> DataFrame:
    band, sort = size_band_columns(starting)
    return df.withColumn("size_band", band).withColumn("size_band_sort", sort.cast("int"))


def size_bands(panel: DataFrame) -> DataFrame:
    """``artist_id, starting_listeners, size_band, size_band_sort`` over all panel dates."""
    ends = panel.groupBy("artist_id").agg(F.min_by("listeners", "snapshot_date").alias("starting_listeners"))
    return with_size_band(ends)


def listener_percentile(panel: DataFrame) -> DataFrame:
    """``artist_id, latest_listeners, listener_percentile``: global percent rank of latest
    listeners, 4 places, computed without a single-partition window."""
    latest = panel.groupBy("artist_id").agg(F.max_by("listeners", "snapshot_date").alias("latest_listeners"))
    ranked = percent_rank(latest, "latest_listeners", (), "listener_percentile", places=4)
    return ranked.select("artist_id", "latest_listeners", "listener_percentile")


def artist_base(artists: DataFrame, panel: DataFrame, pattern: str, with_percentile: bool = True) -> DataFrame:
    """One attribute row per artist with snapshot history (window: all dates).

    ``with_percentile=False`` leaves out ``listener_percentile`` (a global rank), for the
    many readers that only need names, endpoints and bands."""
    require_pattern(pattern)
    ends = series_endpoints(panel)
    a = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"), "mbid")
    joined = a.join(ends, "artist_id")
    safe = ~matches_denylist("artist_name", pattern)
    name_norm = normalize_name("artist_name")
    base = joined.select(
        "artist_id", "artist_name",
        F.when(safe, F.col("artist_name")).otherwise(F.lit("[redacted]")).alias("display_name"),
        "mbid", name_norm.alias("name_norm"),
        slug("artist_id", name_norm, safe).alias("slug"),
        "first_snapshot_date", "latest_snapshot_date", "weeks_tracked", "starting_listeners",
        "latest_listeners", "latest_playcount", safe.alias("is_display_safe"))
    base = with_size_band(base)
    if not with_percentile:
        return base
    ranked = percent_rank(base, "latest_listeners", (), "listener_percentile", places=4)
    return ranked.select(
        "artist_id", "artist_name", "display_name", "mbid", "name_norm", "slug", "first_snapshot_date",
        "latest_snapshot_date", "weeks_tracked", "starting_listeners", "latest_listeners",
        "latest_playcount", "size_band", "size_band_sort", "is_display_safe", "listener_percentile")


def chart_position(artists: DataFrame, charts: DataFrame) -> DataFrame:
    """Best page and best overall position ``(page - 1) * 5 + rank`` per artist; uncharted
    artists are kept with nulls."""
    best = charts.groupBy("artist_id").agg(
        F.min("page").alias("min_page"),
        F.min((F.col("page") - 1) * config.CHART_PAGE_SIZE + F.col("rank")).cast("int").alias("global_rank"))
    a = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"), "mbid")
    return a.join(best, "artist_id", "left").select(
        "artist_id", "artist_name", "mbid", F.col("min_page").cast("int"), "global_rank")


def genre_memberships(genre_artists: DataFrame, genres: DataFrame) -> DataFrame:
    """(artist_id, genre_id, genre, rank_in_genre), one row per artist and genre text,
    lowest rank kept; memberships of unknown genres are dropped.  The genre vocabulary is
    small, so the planner broadcasts it."""
    g = genres.select(F.col("id").alias("genre_id"), "genre")
    joined = genre_artists.select("genre_id", "artist_id", "rank_in_genre").join(g, "genre_id")
    return joined.groupBy("artist_id", "genre").agg(
        F.min("rank_in_genre").alias("rank_in_genre"), F.min("genre_id").alias("genre_id"))


def ranked_genres(genre_artists: DataFrame, genres: DataFrame) -> DataFrame:
    """``artist_id, genres, primary_genre``: genres ordered by the artist's rank in each
    (ties by genre text); the first is primary."""
    m = genre_memberships(genre_artists, genres)
    agg = m.groupBy("artist_id").agg(
        F.array_sort(F.collect_list(F.struct("rank_in_genre", "genre"))).alias("_g"))
    names = F.transform("_g", lambda x: x["genre"])
    return agg.select("artist_id", names.alias("genres"), F.try_element_at(names, F.lit(1)).alias("primary_genre"))
