"""Runnable jobs: each reads the base tables under one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; the tables are read with their
declared schemas (see ``panelcast.sources.tables``).  Parameters keep the defaults
of ``panelcast.config``; the denylist is ``DENYLIST`` unless passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import config
from .functions.ranking import checkpointed
from .operators import analyses, entities, loads, lookups, momentum, network, panel as panel_ops, quality, ratelimit, rollups, search, serving
from .sources import responses as R
from .sources.tables import scratch_dir, stream_path, write_table
from .plans.models import Models
from .sources.tables import Tables

# Denylist of this deployment: names matching it are shown as '[redacted]'.
DENYLIST = "darn|crud"
# Week of the landed fetch run (a Sunday) and the date health is measured on.
RUN_DATE = dt.date(2026, 8, 23)
# Week of the landing that follows it.
NEXT_RUN_DATE = dt.date(2026, 8, 30)


def models(spark: SparkSession, tables_dir: str, pattern: str = DENYLIST,
           series_start: dt.date = config.SERIES_START, as_of: dt.date = RUN_DATE) -> Models:
    return Models(Tables(spark, tables_dir), pattern, series_start, as_of)


# --- entity attributes ---------------------------------------------------------
def series_endpoints(spark, tables_dir):
    """First and latest snapshot dates and values per artist, by date."""
    return panel_ops.series_endpoints(models(spark, tables_dir).panel)


def latest_snapshot(spark, tables_dir):
    """Each artist's newest listener and play counts."""
    return panel_ops.latest_snapshot(models(spark, tables_dir).panel)


def normalized_names(spark, tables_dir):
    """Trimmed, accent-free, lower-case search key of every artist."""
    return entities.normalized_names(Tables(spark, tables_dir).artists)


def redacted_names(spark, tables_dir, pattern: str = DENYLIST):
    """Display-safety flag and display name of every artist under the denylist."""
    return entities.redacted_names(Tables(spark, tables_dir).artists, pattern)


def artist_slugs(spark, tables_dir, pattern: str = DENYLIST):
    """Public URL slug of every artist, hiding unsafe names."""
    return entities.artist_slugs(Tables(spark, tables_dir).artists, pattern)


def size_bands(spark, tables_dir):
    """Size band of every artist from its first recorded listeners."""
    return entities.size_bands(models(spark, tables_dir).panel)


def listener_percentile(spark, tables_dir):
    """Exact global percentile of every artist's latest listeners."""
    return entities.listener_percentile(models(spark, tables_dir).panel)


def artist_base(spark, tables_dir, pattern: str = DENYLIST):
    """One attribute row per artist with history: names, slug, endpoints, band, percentile."""
    return models(spark, tables_dir, pattern).artist_base


def chart_position(spark, tables_dir):
    """Best chart page and overall chart position of every artist."""
    return models(spark, tables_dir).chart_position


def ranked_genres(spark, tables_dir):
    """Each artist's genres in rank order and its primary genre."""
    return models(spark, tables_dir).ranked_genres


# --- growth marts --------------------------------------------------------------
def listener_growth(spark, tables_dir):
    """Week-over-week listener change after the panel's first date."""
    return models(spark, tables_dir).listener_growth


def artist_growth_summary(spark, tables_dir):
    """Per-artist total and mean weekly growth after the panel's first date."""
    return models(spark, tables_dir).artist_growth_summary


def band_weekly_growth(spark, tables_dir):
    """Week-over-week change of each size band's summed listeners."""
    return models(spark, tables_dir).band_weekly_growth


def genre_stats(spark, tables_dir):
    """Per-genre member counts, mean listeners and plays per listener."""
    return models(spark, tables_dir).genre_stats


def genre_growth(spark, tables_dir):
    """Growth statistics of genres with enough long-tracked artists."""
    return models(spark, tables_dir).genre_growth


def similarity_network(spark, tables_dir):
    """Similarity edges between artists with history, same-band or cross-band."""
    return models(spark, tables_dir).similarity_network


# --- serving tables ------------------------------------------------------------
def indexed_timeseries(spark, tables_dir):
    """Each artist's series from the series start, rebased to 100."""
    return models(spark, tables_dir).indexed_timeseries


def artist_profile(spark, tables_dir, pattern: str = DENYLIST):
    """Serving profile per artist: identity, chart, band, genres, growth, peer ranks."""
    return models(spark, tables_dir, pattern).artist_profile


def peer_percent_ranks(spark, tables_dir):
    """Percentile of each artist's growth within its band and its primary genre."""
    return serving.peer_percent_ranks(models(spark, tables_dir).profile_core)


def search_table(spark, tables_dir, pattern: str = DENYLIST):
    """Display-safe artists with the fields name search needs."""
    return models(spark, tables_dir, pattern).search_table


def symmetric_edges(spark, tables_dir):
    """Undirected similarity with the higher score per ordered pair."""
    return models(spark, tables_dir).symmetric_edges


def top_neighbors(spark, tables_dir, pattern: str = DENYLIST):
    """Up to twenty most similar display-safe neighbours per artist."""
    return models(spark, tables_dir, pattern).top_neighbors


def fixed_panel(spark, tables_dir):
    """Artists whose series starts on the earliest series date."""
    return models(spark, tables_dir).fixed_panel


def cohort_membership(spark, tables_dir):
    """Cohorts of each fixed-panel artist: everyone, its band, its primary genre."""
    return models(spark, tables_dir).cohort_membership


def cohort_weekly(spark, tables_dir):
    """Weekly quartiles of the index per cohort of the fixed panel."""
    return models(spark, tables_dir).cohort_weekly


def leaderboards(spark, tables_dir, pattern: str = DENYLIST):
    """Top fifty artists by growth, gain and listeners, overall and per band."""
    return models(spark, tables_dir, pattern).leaderboards


def genre_overview(spark, tables_dir):
    """Every genre's statistics with growth figures where it qualifies."""
    return models(spark, tables_dir).genre_overview


def data_health(spark, tables_dir, pattern: str = DENYLIST, as_of: dt.date = RUN_DATE):
    """One row of freshness and coverage counts for monitoring."""
    return serving.assert_single_row(models(spark, tables_dir, pattern, as_of=as_of).data_health, "data_health")


# --- analyses and report sections ------------------------------------------------
def band_engagement(spark, tables_dir):
    """Per band, mean plays per listener and mean listeners at the latest snapshot."""
    return analyses.band_engagement(models(spark, tables_dir).artist_core)


def band_listener_quantiles(spark, tables_dir):
    """Per band, exact quartiles and 90th percentile of latest listeners."""
    return analyses.band_listener_quantiles(models(spark, tables_dir).artist_core)


def band_ratio_quantiles(spark, tables_dir):
    """Per band, exact quartiles of plays per listener."""
    return analyses.band_ratio_quantiles(models(spark, tables_dir).artist_core)


def growth_by_quintile(spark, tables_dir):
    """Do small artists grow faster? Series growth by quintile of starting listeners."""
    return models(spark, tables_dir).growth_by_quintile


def report_quintiles(spark, tables_dir):
    """The published quintile table, over artists with six or more series weeks."""
    return models(spark, tables_dir).report_quintiles


def band_growth(spark, tables_dir):
    """Per band growth statistics of artists tracked six weeks or more."""
    return analyses.band_growth(models(spark, tables_dir).artist_growth_summary)


def band_growth_trend(spark, tables_dir):
    """Band weekly growth as a trend table ordered by band and date."""
    return analyses.band_growth_trend(models(spark, tables_dir).band_weekly_growth)


def fastest_small_growers(spark, tables_dir):
    """The 25 fastest growers below 250k starting listeners."""
    return analyses.fastest_small_growers(models(spark, tables_dir).artist_growth_summary)


def genre_growth_ranking(spark, tables_dir):
    """Qualifying genres from slowest to fastest median growth."""
    return analyses.genre_growth_ranking(models(spark, tables_dir).genre_growth)


def report_summary(spark, tables_dir):
    """Headline numbers of the published report."""
    return models(spark, tables_dir).report_summary


def report_top_growers(spark, tables_dir, pattern: str = DENYLIST):
    """Top ten small fast growers for the report, unsafe names redacted in place."""
    return models(spark, tables_dir, pattern).report_top_growers


def report_top_genres(spark, tables_dir):
    """The five qualifying genres with the highest median growth."""
    return models(spark, tables_dir).report_top_genres


def neighbor_growth_gap(spark, tables_dir, pattern: str = DENYLIST):
    """Each artist's series growth against the median growth of its top neighbours."""
    m = models(spark, tables_dir, pattern)
    return analyses.neighbor_growth_gap(m.profile_core, m.top_neighbors)


def monthly_rollup(spark, tables_dir):
    """Month-end listeners per artist and size band, written as a table under the shared folder and read back."""
    m = models(spark, tables_dir)
    return checkpointed(rollups.monthly_rollup(m.t.artists, m.panel))


def genre_weekly_cohorts(spark, tables_dir):
    """Weekly quartiles of the index per primary genre, over all artists."""
    m = models(spark, tables_dir)
    return rollups.genre_weekly_cohorts(m.t.artists, m.ranked_genres, m.indexed_timeseries)


def country_growth(spark, tables_dir):
    """Growth of the artists popular in each country."""
    m = models(spark, tables_dir)
    return rollups.country_growth(m.artist_growth_summary, m.t.country_artists, m.t.countries)


def size_effect_by_genre(spark, tables_dir):
    """Whether small artists grow faster than large ones within each genre."""
    m = models(spark, tables_dir)
    return rollups.size_effect_by_genre(m.artist_growth_summary, m.t.genre_artists, m.t.genres)


def weekly_panel_coverage(spark, tables_dir):
    """Completeness of the panel week by week."""
    return rollups.weekly_panel_coverage(Tables(spark, tables_dir).artist_snapshots)


def growth_patterns(spark, tables_dir):
    """Single spikes told from lasting momentum, per artist."""
    return rollups.growth_patterns(models(spark, tables_dir).indexed_timeseries)


def chart_entry_growth(spark, tables_dir):
    """Does entering the chart speed up growth, or does the growth come first?"""
    m = models(spark, tables_dir)
    return momentum.chart_entry_growth(m.t.weekly_charts, m.panel)


def growth_breaks(spark, tables_dir):
    """The week in which each artist's weekly growth moved to another level, and how clear the break is."""
    return momentum.growth_breaks(models(spark, tables_dir).indexed_timeseries)


def weekly_engagement(spark, tables_dir):
    """Weekly plays gained per listener, by size band."""
    m = models(spark, tables_dir)
    return momentum.weekly_engagement(m.indexed_timeseries, entities.size_bands(m.panel))


def network_proximity(spark, tables_dir, pattern: str = DENYLIST):
    """How close each artist is to the large artists over the whole similarity network, beside its growth."""
    m = models(spark, tables_dir, pattern)
    return network.network_proximity(m.symmetric_edges, m.artist_core, m.profile_core)


def growth_drivers(spark, tables_dir, pattern: str = DENYLIST):
    """Do starting size, genre and larger neighbours each go with growth once the others are held equal?"""
    m = models(spark, tables_dir, pattern)
    return network.growth_drivers(m.symmetric_edges, m.artist_core, m.profile_core)


def approx_listener_percentile(spark, tables_dir):
    """Global listener percentile from one quantile sketch (error under 0.001)."""
    return analyses.approx_listener_percentile(models(spark, tables_dir).panel)


def approx_band_quantiles(spark, tables_dir):
    """Per band quartiles of latest listeners from mergeable sketches."""
    return analyses.approx_band_quantiles(models(spark, tables_dir).artist_core)


# --- batch request answers ------------------------------------------------------
def _requests(spark, tables_dir):
    return Tables(spark, tables_dir).api_requests


def lookup_profiles(spark, tables_dir, pattern: str = DENYLIST):
    """Answers a batch of profile requests by slug."""
    m = models(spark, tables_dir, pattern)
    return lookups.lookup_profiles(_requests(spark, tables_dir), m.profile_core)


def lookup_timeseries(spark, tables_dir, pattern: str = DENYLIST):
    """Answers a batch of series requests with each artist's indexed series."""
    m = models(spark, tables_dir, pattern)
    return lookups.lookup_timeseries(_requests(spark, tables_dir), m.profile_core, m.indexed_timeseries)


def lookup_neighbors(spark, tables_dir, pattern: str = DENYLIST):
    """Answers a batch of similar-artist requests with ranked neighbours."""
    m = models(spark, tables_dir, pattern)
    return lookups.lookup_neighbors(_requests(spark, tables_dir), m.profile_core, m.top_neighbors)


def compare_to_cohort(spark, tables_dir, pattern: str = DENYLIST):
    """Each requested artist's series beside its genre or band cohort quartiles."""
    m = models(spark, tables_dir, pattern)
    return lookups.compare_to_cohort(_requests(spark, tables_dir), m.profile_core, m.indexed_timeseries,
                                     m.cohort_weekly)


def compare_to_peers(spark, tables_dir, pattern: str = DENYLIST):
    """Each requested artist's series beside quartiles of its neighbours."""
    m = models(spark, tables_dir, pattern)
    return lookups.compare_to_peers(_requests(spark, tables_dir), m.profile_core, m.indexed_timeseries,
                                    m.top_neighbors)


def _searchable(m):
    """Display-safe artists with the columns search answers carry (no percentile needed)."""
    return m.artist_core.where("is_display_safe")


def search_artists(spark, tables_dir, pattern: str = DENYLIST):
    """Answers a batch of fuzzy name searches: trigram similarity or prefix match."""
    return search.search_artists(_requests(spark, tables_dir), _searchable(models(spark, tables_dir, pattern)))


def suggest_artists(spark, tables_dir, pattern: str = DENYLIST):
    """Up to five loose matches for valid searches that found nothing."""
    return search.suggest_artists(_requests(spark, tables_dir), _searchable(models(spark, tables_dir, pattern)))


def search_index_refresh(spark, tables_dir, pattern: str = DENYLIST, state_dir: str | None = None):
    """A stored search index, built and then brought up to date after a weekly load; artists listed and added
    per trigram."""
    from .plans.ingest import run_weekly_load
    from .plans.search_index import index_report, update_search_index
    from .plans.state import TableState
    t, state_dir = Tables(spark, tables_dir), state_dir or scratch_dir(spark, "search")
    update_search_index(t, state_dir, _searchable(Models(t, pattern)), "index")
    run_weekly_load(spark, t, RUN_DATE, state_dir)
    update_search_index(t, state_dir, _searchable(Models(TableState(t, state_dir), pattern)), f"index-{RUN_DATE}")
    return index_report(t, state_dir)


def lookup_leaderboard(spark, tables_dir, pattern: str = DENYLIST):
    """Answers a batch of leaderboard requests, one slice each."""
    return lookups.lookup_leaderboard(_requests(spark, tables_dir), models(spark, tables_dir, pattern).leaderboards)


def lookup_genres(spark, tables_dir):
    """Answers genre requests: the whole overview or one genre by name."""
    return lookups.lookup_genres(_requests(spark, tables_dir), models(spark, tables_dir).genre_overview)


# --- landed responses and loads -----------------------------------------------------
def classify_responses(spark, tables_dir):
    """Labels every landed API response ok, retryable, not found or fatal."""
    return R.classify_responses(Tables(spark, tables_dir).api_responses)


def resolve_fetch_outcomes(spark, tables_dir):
    """Reduces each artist's info responses to counters, dead or retry."""
    return R.resolve_fetch_outcomes(Tables(spark, tables_dir).api_responses)


def decode_tag_vocabulary(spark, tables_dir):
    """The cleaned, ordered genre vocabulary from the top-tags response."""
    return R.decode_tag_vocabulary(Tables(spark, tables_dir).api_responses)


def decode_chart_pages(spark, tables_dir):
    """Ranked chart entries from landed chart pages."""
    return R.decode_chart_pages(Tables(spark, tables_dir).api_responses)


def decode_genre_members(spark, tables_dir):
    """Ranked genre and country members from landed top-artist lists."""
    return R.decode_genre_members(Tables(spark, tables_dir).api_responses)


def decode_similar_edges(spark, tables_dir):
    """Scored candidate edges from landed similar-artist lists."""
    return R.decode_similar_edges(Tables(spark, tables_dir).api_responses)


def upsert_artists_from_mentions(spark, tables_dir, out_dir: str | None = None):
    """Resolve every mentioned name to an id; the updated artists table and the rejected
    mentions are written under ``out_dir`` (a new folder in the checkpoint folder by default)."""
    t = Tables(spark, tables_dir)
    artists, id_map, rejects = loads.upsert_artists(t.artists, loads.mentions_from_responses(t.api_responses))
    out = out_dir or scratch_dir(spark, "artists-upsert")
    write_table(artists, f"{out}/artists", ["id"])
    write_table(rejects, f"{out}/rejects")
    return id_map


def tracked_population(spark, tables_dir):
    """The tracked artists and which tables make them tracked."""
    t = Tables(spark, tables_dir)
    return loads.tracked_population(t.artists, t.weekly_charts, t.genre_artists, t.country_artists,
                                    t.artist_snapshots)


def snapshot_worklist(spark, tables_dir, snapshot_date: dt.date = RUN_DATE, limit: int | None = None):
    """Artists still to fetch for a week, so a stopped load can resume."""
    t = Tables(spark, tables_dir)
    return loads.snapshot_worklist(t.artists, t.artist_snapshots, t.weekly_charts, t.genre_artists,
                                   t.country_artists, snapshot_date, limit)


def similarity_worklist(spark, tables_dir, limit: int | None = None):
    """Tracked artists without outgoing edges, charted first, for the backfill."""
    t = Tables(spark, tables_dir)
    return loads.similarity_worklist(t.artists, t.artist_snapshots, t.weekly_charts, t.genre_artists,
                                     t.country_artists, t.artist_similarities, limit)


def weekly_snapshot_load(spark, tables_dir, run_date: dt.date = RUN_DATE, state_dir: str | None = None):
    """One weekly load: outcomes per artist; appended snapshot rows and dead flags are
    written to ``state_dir`` (see ``panelcast.plans.ingest``)."""
    from .plans.ingest import run_weekly_load
    t = Tables(spark, tables_dir)
    return run_weekly_load(spark, t, run_date, state_dir or scratch_dir(spark, "weekly-load"))


def catch_up_load(spark, tables_dir, state_dir: str | None = None):
    """Load every week of both landings, oldest first, and report per week what was loaded, dead or is still
    to fetch."""
    from .plans.ingest import catch_up_load as run
    t = Tables(spark, tables_dir)
    return run(t, {"api_responses": t.api_responses, "next_responses": t.next_responses}, state_dir or scratch_dir(spark, "catch-up"))


def expand_population(spark, tables_dir, run_date: dt.date = NEXT_RUN_DATE, state_dir: str | None = None):
    """Seed charts, genres and countries from the next landing, and list who joins the tracked population."""
    from .plans.population import expand_population as run
    t = Tables(spark, tables_dir)
    return run(t, t.next_responses, run_date, state_dir or scratch_dir(spark, "population"))


def repair_catalog(spark, tables_dir, state_dir: str | None = None):
    """Repair all base tables in one run, and count the rows removed per table and reason."""
    from .plans.repair import repair_catalog as run
    return run(Tables(spark, tables_dir), state_dir or scratch_dir(spark, "repair"))


def _stored(spark, report, tables, out_dir):
    """Write new versions of ``tables`` and the report under ``out_dir``, a new folder; returns the report."""
    out = out_dir or scratch_dir(spark, "tables")
    for name, df in {**tables, "report": report}.items():
        write_table(df, f"{out}/{name}")
    return spark.read.schema(report.schema).parquet(f"{out}/report")


def seed_chart_artists(spark, tables_dir, run_date: dt.date = RUN_DATE, out_dir: str | None = None):
    """New chart rows for the run date from landed chart pages, appended with their artists."""
    t = Tables(spark, tables_dir)
    rows, artists = loads.seed_chart_artists(t.api_responses, t.artists, t.weekly_charts, run_date)
    charts = loads.append_with_ids(t.weekly_charts, rows, ["page", "rank", "artist_id"])
    return _stored(spark, rows, {"weekly_charts": charts, "artists": artists}, out_dir)


def seed_genre_artists(spark, tables_dir, run_date: dt.date = RUN_DATE, out_dir: str | None = None):
    """New genre memberships from landed top-tag and per-genre lists, appended with their genres and artists."""
    t = Tables(spark, tables_dir)
    rows, genres, artists = loads.seed_genre_artists(t.api_responses, t.artists, t.genres, t.genre_artists, run_date)
    ids = genres.groupBy("genre").agg(F.min("id").alias("genre_id"))
    members = loads.append_with_ids(t.genre_artists, rows.join(ids, "genre").withColumn("fetched_at", F.lit(run_date)),
                                    ["genre_id", "artist_id"])
    return _stored(spark, rows, {"genre_artists": members, "genres": genres, "artists": artists}, out_dir)


def seed_country_artists(spark, tables_dir, run_date: dt.date = RUN_DATE, out_dir: str | None = None):
    """New country memberships from landed per-country lists, appended with their artists."""
    t = Tables(spark, tables_dir)
    rows, artists = loads.seed_country_artists(t.api_responses, t.artists, t.countries, t.country_artists)
    ids = t.countries.groupBy("country").agg(F.min("id").alias("country_id"))
    members = loads.append_with_ids(t.country_artists, rows.join(ids, "country").withColumn("fetched_at", F.lit(run_date)),
                                    ["country_id", "artist_id"])
    return _stored(spark, rows, {"country_artists": members, "artists": artists}, out_dir)


def seed_similar_artists(spark, tables_dir, run_date: dt.date = RUN_DATE, out_dir: str | None = None):
    """New similarity edges from landed similar-artist lists, appended with their artists."""
    t = Tables(spark, tables_dir)
    rows, artists = loads.seed_similar_artists(t.api_responses, t.artists, t.artist_similarities, run_date)
    edges = loads.append_with_ids(t.artist_similarities, rows, ["artist_id", "similar_name"])
    return _stored(spark, rows, {"artist_similarities": edges, "artists": artists}, out_dir)


def dedupe_artists(spark, tables_dir, out_dir: str | None = None):
    """Merge artists into the lowest id sharing their name up to case and spaces, writing every table
    that changes; returns the artists merged away."""
    t = Tables(spark, tables_dir)
    new = loads.dedupe_artists(t.artists, t.artist_snapshots, t.artist_similarities, t.weekly_charts,
                               t.genre_artists, t.country_artists)
    return _stored(spark, new.pop("dupes"), new, out_dir)


def prune_orphan_artists(spark, tables_dir, out_dir: str | None = None):
    """Write the tables without artists that have no history, chart, genre or country row, and without
    their edges; returns those artists."""
    t = Tables(spark, tables_dir)
    new = loads.prune_orphan_artists(t.artists, t.artist_snapshots, t.weekly_charts, t.genre_artists,
                                     t.country_artists, t.artist_similarities)
    return _stored(spark, new.pop("orphans"), new, out_dir)


# --- data quality ----------------------------------------------------------------------
def _base_tables(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return {name: getattr(t, name) for name in ("artists", "artist_snapshots", "weekly_charts",
                                                "artist_similarities", "genres", "genre_artists",
                                                "countries", "country_artists")}


def check_not_null(spark, tables_dir):
    """Required base-table columns holding nulls."""
    return quality.check_not_null(_base_tables(spark, tables_dir))


def check_unique_keys(spark, tables_dir):
    """Repeated values of declared unique keys."""
    return quality.check_unique_keys(_base_tables(spark, tables_dir))


def check_accepted_values(spark, tables_dir, pattern: str = DENYLIST):
    """Enumerated serving columns holding values outside their lists."""
    m = models(spark, tables_dir, pattern)
    bands = config.BAND_LABELS
    return quality.check_accepted_values([
        ("artist_profile.size_band", m.profile_core, "size_band", bands),
        ("leaderboards.slice_key", m.leaderboards, "slice_key", ("all",) + bands),
        ("cohort_membership.cohort_type", m.cohort_membership, "cohort_type", config.COHORT_TYPES),
        ("leaderboards.slice_type", m.leaderboards, "slice_type", config.LEADERBOARD_METRICS),
    ])


def check_relationships(spark, tables_dir):
    """Child rows whose key has no parent row."""
    t = _base_tables(spark, tables_dir)
    a = t["artists"]
    return quality.check_relationships([
        ("artist_snapshots.artist_id", t["artist_snapshots"], "artist_id", a, "id"),
        ("weekly_charts.artist_id", t["weekly_charts"], "artist_id", a, "id"),
        ("artist_similarities.artist_id", t["artist_similarities"], "artist_id", a, "id"),
        ("artist_similarities.similar_artist_id", t["artist_similarities"], "similar_artist_id", a, "id"),
        ("genre_artists.artist_id", t["genre_artists"], "artist_id", a, "id"),
        ("country_artists.artist_id", t["country_artists"], "artist_id", a, "id"),
        ("genre_artists.genre_id", t["genre_artists"], "genre_id", t["genres"], "id"),
        ("country_artists.country_id", t["country_artists"], "country_id", t["countries"], "id"),
    ])


def check_grain(spark, tables_dir):
    """Repeated grain keys of the series and cohort tables."""
    m = models(spark, tables_dir)
    return quality.check_grain([
        ("indexed_timeseries", m.indexed_timeseries, ["artist_id", "snapshot_date"]),
        ("cohort_weekly", m.cohort_weekly, ["cohort_type", "cohort_key", "snapshot_date"]),
    ])


def check_single_row(spark, tables_dir, pattern: str = DENYLIST, as_of: dt.date = RUN_DATE):
    """Fails when the health table does not have exactly one row."""
    return quality.check_single_row(models(spark, tables_dir, pattern, as_of=as_of).data_health)


def load_diagnostics(spark, tables_dir):
    """Runbook findings after a load."""
    t = Tables(spark, tables_dir)
    return quality.load_diagnostics(t.artists, t.weekly_charts, t.genres)


# --- request log and streams -----------------------------------------------------------
# Salt of the client-key hash of this deployment.
CLIENT_SALT = "panelcast"


def request_rate_audit(spark, tables_dir, salt: str = CLIENT_SALT):
    """The per-client sliding-window request limit replayed over the whole log."""
    return ratelimit.request_rate_audit(Tables(spark, tables_dir).request_log, salt)


def stream_request_rate(spark, tables_dir, salt: str = CLIENT_SALT, out_dir: str | None = None):
    """The request limit as a stream with per-client state."""
    from .streaming.ratelimit import run_rate_stream
    return run_rate_stream(spark, stream_path(tables_dir, "request_log"), out_dir or scratch_dir(spark, "rate"), salt)


def client_sessions(spark, tables_dir, state_dir: str | None = None):
    """Visits of each web client, kept up to date as the request log lands, without addresses."""
    from .streaming.sessions import run_session_stream
    return run_session_stream(spark, stream_path(tables_dir, "request_log"), state_dir or scratch_dir(spark, "sessions"))


def stream_snapshot_ingest(spark, tables_dir, state_dir: str | None = None):
    """Snapshot ingestion from response files as they land."""
    from .streaming.snapshots import stream_snapshot_ingest as run
    t = Tables(spark, tables_dir)
    return run(spark, stream_path(tables_dir, "api_responses"), t.artist_snapshots,
               state_dir or scratch_dir(spark, "ingest"), t.artists)


# --- whole builds -------------------------------------------------------------------------
def model_rebuild(spark, tables_dir, pattern: str = DENYLIST, out_dir: str | None = None):
    """Writes every mart and serving table as one consistent set."""
    from .plans.rebuild import model_rebuild as run
    return run(spark, Tables(spark, tables_dir), pattern, out_dir or scratch_dir(spark, "rebuild"), as_of=RUN_DATE)


def stats_report(spark, tables_dir, pattern: str = DENYLIST):
    """The published report as one JSON document."""
    from .plans.rebuild import stats_report as build
    return build(models(spark, tables_dir, pattern))


def weekly_refresh(spark, tables_dir, pattern: str = DENYLIST, run_date: dt.date = RUN_DATE,
                   state_dir: str | None = None):
    """Weekly run: load the week, rebuild all tables, publish the report."""
    from .plans.rebuild import weekly_refresh as run
    return run(spark, Tables(spark, tables_dir), pattern, run_date, state_dir or scratch_dir(spark, "refresh"))


def incremental_refresh(spark, tables_dir, pattern: str = DENYLIST, state_dir: str | None = None):
    """Two weekly loads: the serving tables are built after the first and brought up to date after the second.
    Returns the rows that the update inserted, changed and deleted per table."""
    from .plans.ingest import run_weekly_load
    from .plans.refresh import refresh_serving_tables
    t, state_dir = Tables(spark, tables_dir), state_dir or scratch_dir(spark, "serving")
    for run_date, responses in ((RUN_DATE, t.api_responses), (NEXT_RUN_DATE, t.next_responses)):
        run_weekly_load(spark, t, run_date, state_dir, responses)
        report = refresh_serving_tables(t, state_dir, pattern, f"refresh-{run_date}")
    return report


def artist_page_bundle(spark, tables_dir, pattern: str = DENYLIST, rebuild_dir: str | None = None):
    """Everything an artist page needs, for a batch of slugs (from a finished rebuild if given)."""
    from .plans.rebuild import RebuiltModels, artist_page_bundle as build
    m = (RebuiltModels(Tables(spark, tables_dir), pattern, rebuild_dir, as_of=RUN_DATE) if rebuild_dir
         else models(spark, tables_dir, pattern))
    return build(_requests(spark, tables_dir), m)
