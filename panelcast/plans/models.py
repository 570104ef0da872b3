"""The dependency graph of the growth models, as lazily built DataFrames.

``Models`` wires the operators together the way the weekly build does: each
property is a DataFrame built once per ``Models`` from the base tables and its
upstream properties.  Nothing runs until an output is written or collected, so an
output asked for alone is planned as one query over only the tables it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from .. import config
from ..operators import analyses, entities, growth, panel, serving
from ..sources.tables import Tables


class Models:
    def __init__(self, tables: Tables, pattern: str, series_start: dt.date = config.SERIES_START,
                 as_of: dt.date | None = None):
        self.t = tables
        self.pattern = pattern
        self.series_start = series_start
        self.as_of = as_of

    # --- base layer -------------------------------------------------------
    @cached_property
    def panel(self) -> DataFrame:
        return panel.snapshot_panel(self.t.artist_snapshots)

    @cached_property
    def first_date(self) -> DataFrame:
        return panel.first_date(self.t.artist_snapshots)

    @cached_property
    def first_series_date(self) -> DataFrame:
        return panel.first_date(self.t.artist_snapshots, self.series_start)

    @cached_property
    def artist_base(self) -> DataFrame:
        return entities.artist_base(self.t.artists, self.panel, self.pattern)

    @cached_property
    def artist_core(self) -> DataFrame:
        """``artist_base`` without the global listener percentile."""
        if "artist_base" in self.__dict__:
            return self.artist_base
        return entities.artist_base(self.t.artists, self.panel, self.pattern, with_percentile=False)

    @cached_property
    def chart_position(self) -> DataFrame:
        return entities.chart_position(self.t.artists, self.t.weekly_charts)

    @cached_property
    def ranked_genres(self) -> DataFrame:
        return entities.ranked_genres(self.t.genre_artists, self.t.genres)

    # --- growth marts -----------------------------------------------------
    @cached_property
    def listener_growth(self) -> DataFrame:
        return growth.listener_growth(self.panel, self.first_date)

    @cached_property
    def artist_growth_summary(self) -> DataFrame:
        return growth.artist_growth_summary(self.t.artists, self.panel, self.t.weekly_charts, self.first_date)

    @cached_property
    def band_weekly_growth(self) -> DataFrame:
        return growth.band_weekly_growth(self.t.artists, self.panel, self.first_date)

    @cached_property
    def genre_stats(self) -> DataFrame:
        return growth.genre_stats(self.t.genres, self.t.genre_artists, self.artist_core)

    @cached_property
    def genre_growth(self) -> DataFrame:
        return growth.genre_growth(self.artist_growth_summary, self.t.genre_artists, self.t.genres)

    @cached_property
    def similarity_network(self) -> DataFrame:
        return growth.similarity_network(self.t.artist_similarities, self.artist_core)

    # --- serving tables ---------------------------------------------------
    @cached_property
    def indexed_timeseries(self) -> DataFrame:
        return serving.indexed_timeseries(self.panel, self.series_start)

    @cached_property
    def artist_profile(self) -> DataFrame:
        return serving.artist_profile(self.artist_base, self.indexed_timeseries, self.chart_position,
                                      self.ranked_genres)

    @cached_property
    def profile_core(self) -> DataFrame:
        """``artist_profile`` without listener and peer percentiles."""
        if "artist_profile" in self.__dict__:
            return self.artist_profile
        return serving.artist_profile(self.artist_core, self.indexed_timeseries, self.chart_position,
                                      self.ranked_genres, with_ranks=False)

    @cached_property
    def search_table(self) -> DataFrame:
        return serving.search_table(self.artist_base)

    @cached_property
    def symmetric_edges(self) -> DataFrame:
        return serving.symmetric_edges(self.t.artist_similarities)

    @cached_property
    def top_neighbors(self) -> DataFrame:
        safe_core = self.artist_core.where("is_display_safe")
        return serving.top_neighbors(self.symmetric_edges, self.profile_core, safe_core)

    @cached_property
    def fixed_panel(self) -> DataFrame:
        return serving.fixed_panel(self.indexed_timeseries, self.first_series_date)

    @cached_property
    def cohort_membership(self) -> DataFrame:
        return serving.cohort_membership(self.artist_core, self.fixed_panel, self.ranked_genres)

    @cached_property
    def cohort_weekly(self) -> DataFrame:
        return serving.cohort_weekly(self.cohort_membership, self.indexed_timeseries)

    @cached_property
    def leaderboards(self) -> DataFrame:
        return serving.leaderboards(self.profile_core)

    @cached_property
    def genre_overview(self) -> DataFrame:
        return serving.genre_overview(self.genre_stats, self.genre_growth)

    @cached_property
    def data_health(self) -> DataFrame:
        as_of = self.as_of or dt.date.today()
        return serving.data_health(self.artist_core, self.profile_core, self.top_neighbors, self.t.genres,
                                   self.panel, self.indexed_timeseries, as_of)

    # --- analyses and report sections --------------------------------------
    @cached_property
    def growth_by_quintile(self) -> DataFrame:
        return analyses.growth_by_quintile(self.panel, self.series_start)

    @cached_property
    def report_quintiles(self) -> DataFrame:
        return analyses.report_quintiles(self.panel, self.series_start)

    @cached_property
    def report_summary(self) -> DataFrame:
        return analyses.report_summary(self.artist_growth_summary, self.t.artist_snapshots)

    @cached_property
    def report_top_growers(self) -> DataFrame:
        return analyses.report_top_growers(self.artist_growth_summary, self.pattern)

    @cached_property
    def report_top_genres(self) -> DataFrame:
        return analyses.report_top_genres(self.genre_growth)
