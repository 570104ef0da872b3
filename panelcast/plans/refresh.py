"""Serving tables that follow the weekly loads without being built anew.

The serving tables lie in the state folder of the loads (see ``panelcast.plans.state``).  A refresh takes the
snapshot rows added since the last one and works from the artists that they belong to:

* series, attributes and growth are computed again for these artists only;
* of the series and cohort weeks, only those with a changed row are computed again, and only those series
  weeks are written; the files of all other weeks stay in use;
* neighbour lists are ranked again for these artists and for those that have one of them as a neighbour;
* ranks over everybody, leaderboards and genre figures come from tables with one row per artist.

The report is written last and completes the refresh.  Readers take the tables of the newest complete one, so
they never see half of it, and a stopped refresh continues with what it has written.

Spark's driver keeps a thread and its memory for a minute after each shuffle and broadcast.  So what several tables
need is written once, and tables are compared one after the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ranking import checkpointed, percent_rank, salted_join
from ..operators import entities, growth, panel, serving
from ..sources.tables import Tables
from .state import TableState

# Serving tables with their keys.
SERVING_KEYS = {
    "indexed_timeseries": ["artist_id", "snapshot_date"],
    "artist_profile": ["artist_id"],
    "search_table": ["artist_id"],
    "top_neighbors": ["artist_id", "similar_artist_id"],
    "cohort_weekly": ["cohort_type", "cohort_key", "snapshot_date"],
    "leaderboards": ["slice_type", "slice_key", "rank"],
    "genre_overview": ["genre_id"],
}
REPORT = "refresh_report"
SERIES, SERIES_WEEKS = "indexed_timeseries", "indexed_timeseries.new"
# Tables whose changes touch every artist's figures, so that a refresh after one starts afresh.
WHOLE_INPUTS = ("artist_snapshots", "weekly_charts", "artist_similarities", "genres", "genre_artists")
# Files that hold the series rows of one week.
WEEK_FILES = 8
_SERIES_SCHEMA = ("artist_id bigint, snapshot_date date, week_number int, listeners bigint, playcount bigint, "
                  "listener_delta bigint, listener_pct_change double, listeners_indexed double")
_REPORT_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, row_count bigint"


class ServingTables:
    """The serving tables as the refresh ``step`` left them, by default the newest complete one."""

    def __init__(self, state: TableState, step: str | None = None):
        self.state, self.step = state, step or max(state.versions(REPORT), default="")

    def weeks(self) -> dict[str, str]:
        """Week -> folder of its series rows."""
        complete = {*self.state.versions(REPORT), self.step}  # not those of a refresh that was given up
        first = max((s for s in self.state.versions(SERIES) if s in complete and s <= self.step), default="")
        found = self.state.parts(first, SERIES) if first else {}
        for step in self.state.versions(SERIES_WEEKS):
            if step in complete and first < step <= self.step:
                found |= self.state.parts(step, SERIES_WEEKS)
        return found

    def read(self, table: str, weeks: set[str] | None = None) -> DataFrame:
        """``table``, of the series only ``weeks`` if given."""
        spark = self.state.spark
        if table != SERIES:
            return spark.read.parquet(self.state.versions(table)[self.step])
        paths = [path for week, path in self.weeks().items() if weeks is None or week in weeks]
        return spark.read.schema(_SERIES_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SERIES_SCHEMA)


def changes(name: str, old: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row: table_name and how many keys ``new`` has inserted, updated (another column differs) and deleted."""
    def packed(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, F.struct(*[c for c in new.columns if c not in keys]).alias(side))
    if old is None:
        return new.agg(F.lit(name).alias("table_name"), F.count("*").alias("inserted"), F.lit(0).cast("bigint").alias("updated"),
                       F.lit(0).cast("bigint").alias("deleted"))
    both = packed(old, "old").join(packed(new, "new"), keys, "full")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(~had).alias("inserted"), F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
                    F.count_if(~has).alias("deleted")).select(F.lit(name).alias("table_name"), "*")


def _difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, each once, found with a single shuffle."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    return both.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").drop("_n")


def _new_snapshots(state: TableState, last: str) -> DataFrame | None:
    """Snapshot rows added after the refresh ``last``; None if only a full build is right: at first, after other
    changes to the tables, and if a row is as old as the first week, on which every growth figure depends."""
    whole = [s for t in WHOLE_INPUTS for s in state.versions(t)] + [
        s for t in WHOLE_INPUTS[1:] for s in state.versions(f"{t}.new")]
    if not last or any(last < s < state.step for s in whole):
        return None
    added = {s: path for s, path in state.versions("artist_snapshots.new").items() if s < state.step}
    if not any(s > last for s in added):
        return state.artist_snapshots.limit(0)
    new = state.spark.read.schema(state.artist_snapshots.schema).parquet(*[path for s, path in added.items() if s > last])
    for start in (None, config.SERIES_START):
        first = panel.first_date(state.artist_snapshots, start).first()[0]
        rows = new if start is None else new.where(F.col("snapshot_date") >= F.lit(start))
        if rows.where(F.col("snapshot_date") <= F.lit(first)).limit(1).count():
            return None
    return new


def _memberships(profile: DataFrame, first: DataFrame, genres: DataFrame) -> DataFrame:
    """Cohorts of the artists whose series starts on the first series date."""
    fixed = profile.crossJoin(F.broadcast(first)).where("series_first_date = _d0").select("artist_id")
    return serving.cohort_membership(profile, fixed, genres)


def refresh_serving_tables(tables: Tables, state_dir: str, pattern: str, name: str) -> DataFrame:
    """Bring the serving tables up to date with the loads in ``state_dir``, in the step ``name``.

    Returns one row per serving table: table_name, inserted, updated, deleted, row_count.  The tables equal
    those built in full; a finished step is returned as it is."""
    state = TableState(tables, state_dir, name)
    done = state.versions(REPORT)
    if state.step in done:
        return state.spark.read.parquet(done[state.step])
    last = max((s for s in done if s < state.step), default="")
    old, now = ServingTables(state, last) if last else None, ServingTables(state, state.step)
    added = _new_snapshots(state, last)
    full = added is None

    def keep(table: str, build: Callable[[], DataFrame], sort_by: list[str], partition_by: list[str] | None = None) -> DataFrame:
        """The table of this step, built unless a stopped run has written it."""
        path = state.versions(table).get(state.step)
        return state.spark.read.parquet(path) if path else state.save(table, build(), sort_by, partition_by)

    snapshots = state.artist_snapshots
    if not full:
        touched = checkpointed(added.select("artist_id").distinct())
        snapshots = snapshots.join(touched, "artist_id", "left_semi")
    rows = checkpointed(panel.snapshot_panel(snapshots))
    first_series_date = panel.first_date(state.artist_snapshots, config.SERIES_START)
    chart = entities.chart_position(state.artists, state.weekly_charts)
    genres = checkpointed(entities.ranked_genres(state.genre_artists, state.genres))

    def updated(table: str, new: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """``table`` with the rows of ``ids`` (by default the touched artists) replaced by ``new``."""
        if full:
            return new
        return old.read(table).join(touched if ids is None else ids, "artist_id", "left_anti").select(*new.columns).unionByName(new)

    # Series: write the weeks in which a row of a touched artist differs.
    series, weeks = checkpointed(serving.indexed_timeseries(rows)), None
    kept = series
    if not full:
        before = old.read(SERIES).join(touched, "artist_id", "left_semi").select(*series.columns)
        weeks = {f"week={r.snapshot_date}" for r in _difference(before, series).select("snapshot_date").distinct().collect()}
        kept = old.read(SERIES, weeks).join(touched, "artist_id", "left_anti").unionByName(
            series.where(F.concat(F.lit("week="), "snapshot_date").isin(weeks)))
    keep(SERIES if full else SERIES_WEEKS, lambda: kept.withColumn("week", F.col("snapshot_date").cast("string")).repartition(
        "week", F.pmod(F.hash("artist_id"), F.lit(WEEK_FILES))), SERVING_KEYS[SERIES], ["week"])

    attributes = checkpointed(entities.artist_base(state.artists, rows, pattern, with_percentile=False))
    base = keep("artist_base", lambda: percent_rank(updated("artist_base", attributes), "latest_listeners", (), "listener_percentile"),
                ["artist_id"])
    summary = keep("artist_growth_summary", lambda: updated("artist_growth_summary", growth.artist_growth_summary(
        state.artists, rows, state.weekly_charts, panel.first_date(state.artist_snapshots))), ["artist_id"])

    def build_profile() -> DataFrame:
        plain = checkpointed(updated("artist_profile", serving.artist_profile(attributes, series, chart, genres, with_ranks=False)))
        return (plain.join(base.select("artist_id", "listener_percentile"), "artist_id")
                .join(serving.peer_percent_ranks(plain), "artist_id", "left").select(*serving.PROFILE_COLUMNS))

    profile = keep("artist_profile", build_profile, ["artist_id"])

    def build_neighbors() -> DataFrame:
        pairs, near = serving.symmetric_edges(state.artist_similarities), None
        if not full:
            near = checkpointed(touched.unionByName(salted_join(
                pairs, touched.withColumnRenamed("artist_id", "similar_artist_id"), ["similar_artist_id"], "inner").select("artist_id")).distinct())
            pairs = salted_join(pairs, near, ["artist_id"], "inner")
        return updated("top_neighbors", serving.top_neighbors(pairs, profile, base.where("is_display_safe")), near)

    def build_cohorts() -> DataFrame:
        members = checkpointed(_memberships(profile, first_series_date, genres))
        if not full:
            before = _memberships(old.read("artist_profile"), first_series_date, genres)
            if _difference(before, members).isEmpty():
                new = serving.cohort_weekly(members, now.read(SERIES, weeks))
                same = old.read("cohort_weekly").where(~F.concat(F.lit("week="), "snapshot_date").isin(weeks))
                number = F.dense_rank().over(Window.partitionBy("cohort_type", "cohort_key").orderBy("snapshot_date"))
                return same.unionByName(new).withColumn("week_number", number.cast("int"))
        return serving.cohort_weekly(members, now.read(SERIES))

    builds = {
        "search_table": lambda: serving.search_table(base),
        "top_neighbors": build_neighbors,
        "cohort_weekly": build_cohorts,
        "leaderboards": lambda: serving.leaderboards(profile),
        "genre_overview": lambda: serving.genre_overview(growth.genre_stats(state.genres, state.genre_artists, base),
                                                         growth.genre_growth(summary, state.genre_artists, state.genres)),
    }
    for table, build in builds.items():
        keep(table, build, SERVING_KEYS[table])
    report = []
    for table, keys in SERVING_KEYS.items():
        part = weeks if table == SERIES else None  # all other weeks are the same files
        changed = changes(table, old and old.read(table, part), now.read(table, part), keys).first()
        report.append((*changed, now.read(table).count()))
    return state.save(REPORT, state.spark.createDataFrame(report, _REPORT_SCHEMA).coalesce(1))
