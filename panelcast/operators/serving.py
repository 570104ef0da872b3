"""Serving tables: indexed series, profiles, peer ranks, neighbours, cohorts, leaderboards, health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import exact_mean, pct_change, round_half_up, round_ratio
from ..functions.ranking import checkpointed, exact_quantiles, percent_rank, salted_join
from .panel import artist_window


def indexed_timeseries(panel: DataFrame, series_start: dt.date = config.SERIES_START) -> DataFrame:
    """Each artist's series from ``series_start``, rebased to 100 at its first row."""
    rows = panel.where(F.col("snapshot_date") >= F.lit(series_start))
    w = artist_window()
    first = F.first("listeners").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("listeners").over(w)
    return rows.select(
        "artist_id", "snapshot_date", F.row_number().over(w).cast("int").alias("week_number"),
        "listeners", "playcount", (F.col("listeners") - prev).alias("listener_delta"),
        pct_change("listeners", prev).cast("double").alias("listener_pct_change"),
        round_ratio("listeners", first, 2, scale=100).cast("double").alias("listeners_indexed"))


def series_growth(series: DataFrame) -> DataFrame:
    """Per artist over the indexed series: dates, weeks, endpoints and growth."""
    per = series.groupBy("artist_id").agg(
        F.min("snapshot_date").alias("series_first_date"), F.max("snapshot_date").alias("series_last_date"),
        F.count(F.lit(1)).alias("weeks_tracked"),
        F.min_by("listeners", "snapshot_date").alias("starting_listeners"),
        F.max_by("listeners", "snapshot_date").alias("latest_listeners"),
        exact_mean(F.col("listener_pct_change").cast("decimal(38,2)")).alias("_avg"))
    growth = F.when(F.col("weeks_tracked") >= 2, pct_change("latest_listeners", "starting_listeners"))
    return per.select(
        "artist_id", "series_first_date", "series_last_date", "weeks_tracked", "starting_listeners",
        "latest_listeners", (F.col("latest_listeners") - F.col("starting_listeners")).alias("total_listener_delta"),
        growth.cast("double").alias("total_pct_growth"), round_half_up("_avg", 2).alias("avg_weekly_pct_change"))


def peer_percent_ranks(profile_core: DataFrame) -> DataFrame:
    """Percent rank of total growth among the artist's size band and among its primary
    genre (4 places); artists without growth are left out of the population.  Both ranks
    come from one pass: each artist appears once per peer group, keyed by the group's kind."""
    pop = profile_core.select("artist_id", "size_band", "primary_genre", "total_pct_growth").where(
        F.col("total_pct_growth").isNotNull())
    groups = F.array(F.struct(F.lit("band").alias("kind"), F.col("size_band").alias("peer")),
                     F.struct(F.lit("genre").alias("kind"), F.col("primary_genre").alias("peer")))
    stacked = pop.select("artist_id", "total_pct_growth", F.explode(groups).alias("g")).select(
        "artist_id", "total_pct_growth", "g.kind", "g.peer").where(F.col("peer").isNotNull())
    ranked = percent_rank(stacked, "total_pct_growth", ["kind", "peer"], "_pr")
    wide = ranked.groupBy("artist_id").agg(
        F.max(F.when(F.col("kind") == "band", F.col("_pr"))).alias("pct_rank_in_size_band"),
        F.max(F.when(F.col("kind") == "genre", F.col("_pr"))).alias("pct_rank_in_genre"))
    return profile_core.select("artist_id").join(wide, "artist_id", "left")


PROFILE_COLUMNS = (
    "artist_id", "slug", "display_name", "name_norm", "mbid", "is_display_safe", "min_page", "global_rank",
    "size_band", "size_band_sort", "listener_percentile", "genres", "primary_genre", "series_first_date",
    "series_last_date", "weeks_tracked", "starting_listeners", "latest_listeners", "total_listener_delta",
    "total_pct_growth", "avg_weekly_pct_change", "pct_rank_in_size_band", "pct_rank_in_genre")


def artist_profile(base: DataFrame, series: DataFrame, chart: DataFrame, genres_ranked: DataFrame,
                   with_ranks: bool = True) -> DataFrame:
    """One serving profile per artist with history (series columns from the SERIES window).

    ``with_ranks=False`` leaves out the peer percent ranks (and uses ``base`` as given, with or
    without ``listener_percentile``), for readers that need neither."""
    cols = [c for c in ("artist_id", "slug", "display_name", "name_norm", "mbid", "is_display_safe", "size_band",
                        "size_band_sort", "listener_percentile") if c in base.columns]
    core = (base.select(*cols)
            .join(chart.select("artist_id", "min_page", "global_rank"), "artist_id", "left")
            .join(genres_ranked, "artist_id", "left")
            .join(series_growth(series), "artist_id", "left")
            .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>"))))
    if not with_ranks:
        return core.select(*[c for c in PROFILE_COLUMNS if c in core.columns])
    core = checkpointed(core)  # read by both peer ranks and the final join
    ranks = peer_percent_ranks(core)
    return core.join(ranks, "artist_id", "left").select(*PROFILE_COLUMNS)


def search_table(base: DataFrame) -> DataFrame:
    """Display-safe artists with the fields name search needs."""
    return base.where(F.col("is_display_safe")).select(
        "artist_id", "slug", "display_name", "name_norm", "size_band", "size_band_sort", "latest_listeners",
        "listener_percentile", "weeks_tracked")


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (no null targets, no self-loops), higher score per pair."""
    e = edges.where(F.col("similar_artist_id").isNotNull() & (F.col("artist_id") != F.col("similar_artist_id")))
    both = e.select(F.explode(F.array(
        F.struct(F.col("artist_id").alias("a"), F.col("similar_artist_id").alias("b")),
        F.struct(F.col("similar_artist_id").alias("a"), F.col("artist_id").alias("b")))).alias("p"),
        "similarity_score")
    return both.groupBy(F.col("p.a").alias("artist_id"), F.col("p.b").alias("similar_artist_id")).agg(
        F.max("similarity_score").alias("similarity_score"))


def top_neighbors(sym: DataFrame, profile: DataFrame, search: DataFrame,
                  k: int = config.MAX_SIMILAR_PER_ARTIST) -> DataFrame:
    """Up to ``k`` most similar display-safe neighbours per artist, both ends filtered
    before ranking; ties go to the neighbour with more listeners (all dates), then the
    lower id.  ``row_number() <= k`` is planned as a window group limit, which
    keeps only k rows per artist in each task before the shuffle, so an artist
    linked to a large share of all edges costs no more than k rows per task."""
    safe = profile.where(F.col("is_display_safe"))
    src = safe.select("artist_id")
    nb = (search.select(F.col("artist_id").alias("similar_artist_id"), "slug", "display_name", "size_band",
                        "latest_listeners")
          .join(safe.select(F.col("artist_id").alias("similar_artist_id"), "total_pct_growth", "weeks_tracked"),
                "similar_artist_id"))
    # A popular artist is an end of many pairs.
    pairs = salted_join(sym, src, ["artist_id"], "inner")
    pairs = salted_join(pairs, nb, ["similar_artist_id"], "inner")
    w = Window.partitionBy("artist_id").orderBy(F.desc("similarity_score"), F.desc_nulls_last("latest_listeners"),
                                                F.asc("similar_artist_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("artist_id", "similar_artist_id", "similarity_score", F.col("rank").cast("int"), "slug",
                         "display_name", "size_band", "latest_listeners", "total_pct_growth", "weeks_tracked")


def fixed_panel(series: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Artists whose series starts on the earliest series date of all (``first``: a one-row
    ``_d0`` table, see ``panel.first_date``; else taken from ``series``)."""
    starts = series.groupBy("artist_id").agg(F.min("snapshot_date").alias("_s"))
    d0 = first if first is not None else series.agg(F.min("snapshot_date").alias("_d0"))
    return starts.crossJoin(F.broadcast(d0)).where(F.col("_s") == F.col("_d0")).select("artist_id")


def cohort_membership(base: DataFrame, panel_ids: DataFrame, genres_ranked: DataFrame) -> DataFrame:
    """('all','all'), ('size_band', band) and ('genre', primary genre) per fixed-panel artist."""
    members = (base.select("artist_id", "size_band").join(panel_ids, "artist_id", "left_semi")
               .join(genres_ranked.select("artist_id", "primary_genre"), "artist_id", "left"))
    cohorts = F.array(
        F.struct(F.lit("all").alias("cohort_type"), F.lit("all").alias("cohort_key")),
        F.struct(F.lit("size_band").alias("cohort_type"), F.col("size_band").alias("cohort_key")),
        F.struct(F.lit("genre").alias("cohort_type"), F.col("primary_genre").alias("cohort_key")))
    return members.select("artist_id", F.explode(cohorts).alias("c")).select(
        "artist_id", "c.cohort_type", "c.cohort_key").where(F.col("cohort_key").isNotNull())


def cohort_weekly(membership: DataFrame, series: DataFrame, min_size: int = config.MIN_COHORT_SIZE) -> DataFrame:
    """Weekly quartiles of the index and median weekly change per cohort (2 places).
    Small cohort-weeks are dropped before weeks are numbered.  The quantiles come from
    ``exact_quantiles``, so the everyone-cohort is never gathered into one task."""
    keys = ["cohort_type", "cohort_key", "snapshot_date"]
    j = membership.join(series.select("artist_id", "snapshot_date", "listeners_indexed", "listener_pct_change"),
                        "artist_id")
    # Both metrics in one pass: the metric name is one more group key.  The large join is read once, down to
    # its distinct values with counts (nulls kept); cohort sizes and quantiles both come from those.
    values = checkpointed(j.select(*keys, F.explode(F.array(
        F.struct(F.lit("idx").alias("metric"), F.col("listeners_indexed").cast("decimal(38,2)").alias("v")),
        F.struct(F.lit("chg").alias("metric"), F.col("listener_pct_change").cast("decimal(38,2)").alias("v")))
    ).alias("s")).groupBy(*keys, "s.metric", "s.v").agg(F.count(F.lit(1)).alias("artists")))
    counts = (values.where(F.col("metric") == "idx").groupBy(*keys).agg(F.sum("artists").alias("artist_count"))
              .where(F.col("artist_count") >= min_size))
    q = exact_quantiles(values.join(counts.select(*keys), keys, "left_semi"), "v", [*keys, "metric"],
                        [0.25, 0.5, 0.75], ["_p25", "_p50", "_p75"], weight="artists")
    idx = q.where(F.col("metric") == "idx").select(*keys, "_p25", "_p50", "_p75")
    chg = q.where(F.col("metric") == "chg").select(*keys, F.col("_p50").alias("_m"))
    out = (counts.join(idx, keys, "left").join(chg, keys, "left"))
    wk = F.dense_rank().over(Window.partitionBy("cohort_type", "cohort_key").orderBy("snapshot_date"))
    return out.select(
        "cohort_type", "cohort_key", "snapshot_date", wk.cast("int").alias("week_number"), "artist_count",
        round_half_up("_p25", 2).alias("p25_indexed"), round_half_up("_p50", 2).alias("median_indexed"),
        round_half_up("_p75", 2).alias("p75_indexed"), round_half_up("_m", 2).alias("median_pct_change"))


LEADERBOARD_ARTIST_COLUMNS = ("artist_id", "slug", "display_name", "size_band", "starting_listeners",
                              "latest_listeners", "total_listener_delta", "total_pct_growth", "weeks_tracked")


def leaderboards(profile: DataFrame, floor: int = config.LEADERBOARD_FLOOR,
                 n: int = config.LEADERBOARD_SIZE) -> DataFrame:
    """Top ``n`` per metric, overall and per size band.  Candidates are display-safe, have
    growth, start at or above ``floor`` and have the longest series of all profiles.
    One unpivot plus one window replaces six scans; ``row_number() <= n`` becomes a
    window group limit, so the 'all' slice is cut to n rows per task before the shuffle."""
    longest = profile.agg(F.max("weeks_tracked").alias("_maxw"))
    cand = (profile.crossJoin(F.broadcast(longest))
            .where(F.col("is_display_safe") & F.col("total_pct_growth").isNotNull()
                   & (F.col("starting_listeners") >= floor) & (F.col("weeks_tracked") == F.col("_maxw")))
            .select(*LEADERBOARD_ARTIST_COLUMNS))
    metrics = F.array(*[F.struct(F.lit(name).alias("slice_type"), F.col(col).cast("double").alias("metric_value"))
                        for name, col in zip(config.LEADERBOARD_METRICS,
                                             ("total_pct_growth", "total_listener_delta", "latest_listeners"))])
    scopes = F.array(F.lit("all"), F.col("size_band"))
    long = cand.select("*", F.explode(metrics).alias("m")).select("*", F.explode(scopes).alias("slice_key"))
    w = Window.partitionBy("m.slice_type", "slice_key").orderBy(F.desc("m.metric_value"), F.asc("artist_id"))
    ranked = long.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
    return ranked.select(F.col("m.slice_type").alias("slice_type"), "slice_key", F.col("rank").cast("int"),
                         F.col("m.metric_value").alias("metric_value"), *LEADERBOARD_ARTIST_COLUMNS)


def genre_overview(stats: DataFrame, growth: DataFrame) -> DataFrame:
    """Every genre's member statistics with growth figures where the genre qualifies."""
    g = growth.select("genre", "avg_total_pct_growth", "median_total_pct_growth",
                      F.col("avg_weekly_pct_change").alias("growth_avg_weekly_pct_change"))
    return stats.join(g, "genre", "left").select(
        "genre_id", "genre", "artist_count", "avg_listeners", "avg_plays_per_listener", "large_count",
        "small_count", "avg_total_pct_growth", "median_total_pct_growth", "growth_avg_weekly_pct_change")


def data_health(base: DataFrame, profile: DataFrame, neighbors: DataFrame, genres: DataFrame, panel: DataFrame,
                series: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of freshness and coverage counts; over 7 days since a snapshot means a missed run."""
    bands = base.agg(F.count(F.lit(1)).alias("artists_total"),
                     *[F.count_if(F.col("size_band_sort") == i).alias(f"band_{i}") for i in range(1, 8)])
    with_nb = neighbors.select("artist_id").distinct()
    prof = profile.join(with_nb.withColumn("_nb", F.lit(True)), "artist_id", "left").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("is_display_safe")).alias("searchable"),
        F.count_if(~F.col("is_display_safe")).alias("redacted"),
        F.count_if(F.size("genres") > 0).alias("with_genre"),
        F.count_if(F.coalesce(F.col("_nb"), F.lit(False))).alias("with_neighbors"))
    g = genres.agg(F.count(F.lit(1)).alias("genres_total"))
    snaps = panel.agg(F.count(F.lit(1)).alias("snapshot_rows"),
                      F.count_distinct("snapshot_date").alias("snapshot_dates"),
                      F.min("snapshot_date").alias("first_snapshot_date"),
                      F.max("snapshot_date").alias("latest_snapshot_date"))
    ser = series.agg(F.count_distinct("snapshot_date").alias("series_weeks"),
                     F.min("snapshot_date").alias("series_start_date"))
    row = bands.crossJoin(prof).crossJoin(g).crossJoin(snaps).crossJoin(ser)
    return row.select(
        "artists_total", *[f"band_{i}" for i in range(1, 8)], "profiles", "searchable", "redacted", "with_genre",
        "with_neighbors", "genres_total", "snapshot_rows", "snapshot_dates", "first_snapshot_date",
        "latest_snapshot_date",
        F.datediff(F.lit(as_of), F.col("latest_snapshot_date")).cast("int").alias("days_since_snapshot"),
        "series_weeks", "series_start_date")


def assert_single_row(df: DataFrame, what: str = "table") -> DataFrame:
    """Fail unless ``df`` has exactly one row."""
    n = df.count()
    if n != 1:
        raise ValueError(f"{what} must have exactly one row, found {n}")
    return df
