"""Batch answers to artist-page requests: profiles, series, neighbours, comparisons,
leaderboards and genres.  Each request batch is validated with columns, then joined
to the serving tables restricted to the requested keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ranking import sorted_array_quantile
from .requests import parse_limit, requests_for, restrict_to_keys, slug_id


def _status(valid: Column, found: Column) -> Column:
    return F.when(~valid, "invalid").when(~found, "not_found").otherwise("ok")


def _resolve(requests: DataFrame, endpoint: str, profile: DataFrame, extra_valid: Column | None = None,
              extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """request_id, _id, status, plus the requested profile row's columns (prefixed ``p_``)."""
    r = requests_for(requests, endpoint).select("request_id", slug_id("slug").alias("_id"), "vs")
    valid = F.col("_id").isNotNull()
    if extra_valid is not None:
        valid = valid & extra_valid
    r = r.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    prof = restrict_to_keys(profile.withColumnRenamed("artist_id", "_id"), r, "_id")
    prof = prof.select("_id", *[F.col(c).alias("p_" + c) for c in prof.columns if c != "_id"], F.lit(True).alias("_found"))
    j = r.join(prof, "_id", "left")
    return j.withColumn("status", _status(F.col("_valid"), F.coalesce("_found", F.lit(False))))


def _artist_id() -> Column:
    return F.when(F.col("status") == "ok", F.col("_id")).alias("artist_id")


def _insufficient() -> Column:
    return F.when(F.col("status") == "ok", F.coalesce(F.col("p_weeks_tracked"), F.lit(0)) < config.INSUFFICIENT_WEEKS)


def lookup_profiles(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per profile request; name_norm is hidden for unsafe artists."""
    j = _resolve(requests, "profile", profile)
    ok = F.col("status") == "ok"
    return j.select(
        "request_id", "status", _artist_id(), F.when(ok, F.col("p_slug")).alias("slug"),
        F.when(ok, F.col("p_display_name")).alias("display_name"),
        F.when(ok & F.col("p_is_display_safe"), F.col("p_name_norm")).alias("name_norm"),
        F.when(ok, F.col("p_size_band")).alias("size_band"),
        F.when(ok, F.col("p_total_pct_growth")).alias("total_pct_growth"),
        F.when(ok, F.col("p_weeks_tracked")).alias("weeks_tracked"), _insufficient().alias("insufficient_data"))


def _arrays_for(j: DataFrame, rows: DataFrame, fields: list[str], sort_key: str, out: str) -> DataFrame:
    """Attach, to each ok request, the array of its artist's rows sorted by ``sort_key``
    (an empty array when the artist has none; null unless ok)."""
    wanted = j.where(F.col("status") == "ok").select(F.col("_id").alias("artist_id"))
    sub = restrict_to_keys(rows, wanted, "artist_id")
    arr = sub.groupBy("artist_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col(sort_key).alias("_k"), *[F.col(f) for f in fields]))).alias("_a"))
    arr = arr.select(F.col("artist_id").alias("_id"),
                     F.transform("_a", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("_arr"))
    out_col = F.when(F.col("status") == "ok", F.coalesce("_arr", F.array().cast(arr.schema["_arr"].dataType)))
    return j.join(arr, "_id", "left").withColumn(out, out_col)


def lookup_timeseries(requests: DataFrame, profile: DataFrame, series: DataFrame) -> DataFrame:
    j = _resolve(requests, "timeseries", profile)
    fields = ["snapshot_date", "week_number", "listeners", "listener_pct_change", "listeners_indexed"]
    out = _arrays_for(j, series, fields, "snapshot_date", "points")
    return out.select("request_id", "status", _artist_id(), "points")


def lookup_neighbors(requests: DataFrame, profile: DataFrame, neighbors: DataFrame) -> DataFrame:
    j = _resolve(requests, "similar", profile)
    fields = ["rank", "similar_artist_id", "slug", "display_name", "similarity_score", "latest_listeners"]
    out = _arrays_for(j, neighbors, fields, "rank", "neighbors")
    return out.select("request_id", "status", _artist_id(), "neighbors")


_POINT_FIELDS = ["snapshot_date", "listeners_indexed", "cohort_count", "p25", "median", "p75", "band_width"]


def _compare_output(j: DataFrame, points: DataFrame) -> DataFrame:
    """Pack per-date comparison points into a sorted array per request."""
    arr = points.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct(*_POINT_FIELDS))).alias("_pts"))
    out = j.join(arr, "request_id", "left")
    ok = F.col("status") == "ok"
    pts = F.when(ok, F.coalesce("_pts", F.array().cast(arr.schema["_pts"].dataType)))
    available = F.when(ok, F.coalesce(F.exists("_pts", lambda p: p["median"].isNotNull()), F.lit(False)))
    return out.select("request_id", "status", _artist_id(), available.alias("cohort_available"),
                      _insufficient().alias("insufficient_data"), pts.alias("points"))


def compare_to_cohort(requests: DataFrame, profile: DataFrame, series: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The artist's indexed series beside its genre or size-band cohort's quartiles, per date."""
    vs = F.col("vs")
    r = requests_for(requests, "compare").where(vs.isNull() | (vs != "similar"))
    j = _resolve(r, "compare", profile, extra_valid=vs.isin("genre", "size_band"))
    j = j.withColumn("_ctype", F.col("vs")).withColumn(
        "_ckey", F.when(F.col("vs") == "genre", F.col("p_primary_genre")).otherwise(F.col("p_size_band")))
    ok = j.where(F.col("status") == "ok").select("request_id", F.col("_id").alias("artist_id"), "_ctype", "_ckey")
    s = restrict_to_keys(series, ok, "artist_id").select("artist_id", "snapshot_date", "listeners_indexed")
    c = cohorts.select(F.col("cohort_type").alias("_ctype"), F.col("cohort_key").alias("_ckey"), "snapshot_date",
                       F.col("artist_count").alias("cohort_count"), F.col("p25_indexed").alias("p25"),
                       F.col("median_indexed").alias("median"), F.col("p75_indexed").alias("p75"))
    pts = ok.join(s, "artist_id").join(c, ["_ctype", "_ckey", "snapshot_date"], "left")
    pts = pts.withColumn("band_width", F.round(F.col("p75") - F.col("p25"), 2))
    return _compare_output(j, pts)


def compare_to_peers(requests: DataFrame, profile: DataFrame, series: DataFrame,
                     neighbors: DataFrame) -> DataFrame:
    """The artist's indexed series beside per-date quartiles of its top neighbours' indexes.
    A peer group holds at most k neighbours, so each (request, date) group is bounded."""
    r = requests_for(requests, "compare").where(F.col("vs") == "similar")
    j = _resolve(r, "compare", profile)
    ok = j.where(F.col("status") == "ok").select("request_id", F.col("_id").alias("artist_id"))
    own = restrict_to_keys(series, ok, "artist_id").select("artist_id", "snapshot_date", "listeners_indexed")
    peers = restrict_to_keys(neighbors, ok, "artist_id").select("artist_id", F.col("similar_artist_id").alias("_peer"))
    peer_series = restrict_to_keys(series.withColumnRenamed("artist_id", "_peer"), peers, "_peer").select(
        "_peer", "snapshot_date", F.col("listeners_indexed").cast("decimal(20,2)").alias("_v"))
    pv = peers.join(peer_series, "_peer").groupBy("artist_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("cohort_count"), F.array_sort(F.collect_list("_v")).alias("_vals"))
    n = F.size("_vals")
    pv = pv.select("artist_id", "snapshot_date", "cohort_count", sorted_array_quantile(F.col("_vals"), n, 25).alias("p25"),
                   sorted_array_quantile(F.col("_vals"), n, 50).alias("median"),
                   sorted_array_quantile(F.col("_vals"), n, 75).alias("p75"))
    pts = ok.join(own, "artist_id").join(pv, ["artist_id", "snapshot_date"], "left")
    pts = pts.withColumn("cohort_count", F.coalesce("cohort_count", F.lit(0)).cast("bigint")).withColumn(
        "band_width", F.round(F.col("p75") - F.col("p25"), 2))
    return _compare_output(j, pts)


def lookup_leaderboard(requests: DataFrame, boards: DataFrame) -> DataFrame:
    """One leaderboard slice per request in rank order; unknown slices and bad limits are invalid."""
    r = requests_for(requests, "leaderboard")
    key = F.coalesce(F.col("slice_key"), F.lit("all"))
    limit, limit_ok = parse_limit("result_limit", config.LEADERBOARD_DEFAULT_LIMIT, config.LEADERBOARD_MAX_LIMIT)
    valid = (F.coalesce(F.col("slice_type").isin(*config.LEADERBOARD_METRICS), F.lit(False))
             & key.isin("all", *config.BAND_LABELS) & limit_ok)
    p = r.select("request_id", F.col("slice_type"), key.alias("slice_key"), limit.alias("_limit"), valid.alias("_valid"))
    b = boards.select("slice_type", "slice_key", "rank", "artist_id", "metric_value", "display_name")
    ok = p.where("_valid").join(b, ["slice_type", "slice_key"]).where(F.col("rank") <= F.col("_limit")).select(
        "request_id", F.lit("ok").alias("status"), "rank", "artist_id", "metric_value", "display_name")
    bad = p.where(~F.col("_valid")).select(
        "request_id", F.lit("invalid").alias("status"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("artist_id"), F.lit(None).cast("double").alias("metric_value"),
        F.lit(None).cast("string").alias("display_name"))
    return ok.unionByName(bad)


def lookup_genres(requests: DataFrame, overview: DataFrame) -> DataFrame:
    """The whole genre overview (null q), or the genres equal to q ignoring case."""
    r = requests_for(requests, "genres").select("request_id", "q")
    g = overview.select("genre", "artist_count", "avg_listeners", "median_total_pct_growth")
    # Each genre is found under its own name and under the key of requests for all.
    g = g.withColumn("_key", F.explode(F.array(F.lit("*"), F.concat(F.lit("="), F.lower("genre")))))
    j = r.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.lower("q")), F.lit("*"))).join(g, "_key", "left")
    w = Window.partitionBy("request_id").orderBy(F.desc_nulls_last("avg_listeners"), F.asc("genre"))
    found = F.col("genre").isNotNull()
    return j.select(
        "request_id", F.when(found, "ok").otherwise("not_found").alias("status"),
        F.when(found, F.row_number().over(w)).cast("int").alias("position"), "genre", "artist_count",
        "avg_listeners", "median_total_pct_growth")
