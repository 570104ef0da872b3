"""The weekly model rebuild, the published stats report, the weekly refresh and the
artist-page bundle."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables, write_table
from .ingest import run_weekly_load
from .models import Models
from .state import TableState

# Output tables of a rebuild with their lookup sort keys.
REBUILD_OUTPUTS = {
    "artist_base": ["artist_id"],
    "chart_position": ["artist_id"],
    "listener_growth": ["artist_id", "snapshot_date"],
    "artist_growth_summary": ["artist_id"],
    "band_weekly_growth": ["size_band", "snapshot_date"],
    "genre_stats": ["genre_id"],
    "genre_growth": ["genre"],
    "similarity_network": ["artist_id"],
    "indexed_timeseries": ["artist_id", "snapshot_date"],
    "artist_profile": ["artist_id"],
    "search_table": ["artist_id"],
    "symmetric_edges": ["artist_id"],
    "top_neighbors": ["artist_id", "rank"],
    "cohort_membership": ["artist_id"],
    "cohort_weekly": ["cohort_type", "cohort_key", "snapshot_date"],
    "leaderboards": ["slice_type", "slice_key", "rank"],
    "genre_overview": ["genre_id"],
    "data_health": [],
}


class MaterializedModels(Models):
    """``Models`` whose shared intermediates are written once and read back, so each
    output with several readers (the panel, artist base, series and profile) is
    computed once per rebuild instead of once per reader."""

    def __init__(self, tables: Tables, pattern: str, out_dir: str, **kw):
        super().__init__(tables, pattern, **kw)
        self.out_dir = out_dir
        self._written: dict[str, DataFrame] = {}

    def materialize(self, name: str) -> DataFrame:
        if name not in self._written:
            path = f"{self.out_dir}/{name}"
            write_table(getattr(self, name), path, REBUILD_OUTPUTS.get(name))
            df = self.t.spark.read.parquet(path)
            self._written[name] = df
            self.__dict__[name] = df
        return self._written[name]


def model_rebuild(spark: SparkSession, tables: Tables, pattern: str, out_dir: str,
                  as_of: dt.date | None = None) -> DataFrame:
    """Write every mart and serving table under ``out_dir``; returns (table, rows, path).

    Multi-reader intermediates are materialized first and the other tables are built
    from them, so the set is consistent: every table comes from one read of the inputs."""
    m = MaterializedModels(tables, pattern, out_dir, as_of=as_of)
    m.__dict__["panel"] = _persisted_panel(spark, m, out_dir)
    for name in ("artist_base", "indexed_timeseries", "artist_growth_summary", "artist_profile"):
        m.materialize(name)
    for name in REBUILD_OUTPUTS:
        m.materialize(name)
    rows = [(name, m._written[name].count(), f"{out_dir}/{name}") for name in REBUILD_OUTPUTS]
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


class RebuiltModels(Models):
    """The model graph over a finished rebuild: every table it wrote is read from
    ``rebuild_dir`` instead of recomputed, so request answers join small, sorted serving
    tables."""

    def __init__(self, tables: Tables, pattern: str, rebuild_dir: str, **kw):
        super().__init__(tables, pattern, **kw)
        spark = tables.spark
        for name in REBUILD_OUTPUTS:
            self.__dict__[name] = spark.read.parquet(f"{rebuild_dir}/{name}")
        self.__dict__["panel"] = spark.read.parquet(f"{rebuild_dir}/_panel")
        self.__dict__["artist_core"] = self.__dict__["artist_base"]
        self.__dict__["profile_core"] = self.__dict__["artist_profile"]


def _persisted_panel(spark: SparkSession, m: Models, out_dir: str) -> DataFrame:
    path = f"{out_dir}/_panel"
    write_table(m.panel, path, ["artist_id", "snapshot_date"])
    return spark.read.parquet(path)


def stats_report(m: Models, generated_at: dt.datetime | None = None) -> DataFrame:
    """One row holding the report as JSON: generated_at, summary, growth_by_size_quintile,
    top_growing_artists and genre_growth; arrays keep their order."""
    def ordered(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
        return df.agg(F.transform(F.array_sort(F.collect_list(F.struct(F.col(key).alias("_k"), *cols))),
                                  lambda x: x.dropFields("_k")).alias("v"))
    quint = ordered(m.report_quintiles, "quintile", ["quintile", "artist_count", "band_min", "band_max",
                                                     "avg_pct_growth", "median_pct_growth", "p90_pct_growth"])
    growers = ordered(m.report_top_growers, "position", ["artist_name", "starting_count", "ending_count",
                                                         "total_pct_growth"])
    genres = ordered(m.report_top_genres, "position", ["genre", "artist_count", "median_total_pct_growth"])
    summary = m.report_summary.select(F.struct("artist_count", "weeks_tracked", "latest_snapshot").alias("v"))
    when = generated_at or dt.datetime.now(dt.timezone.utc)
    doc = (summary.withColumnRenamed("v", "summary").crossJoin(quint.withColumnRenamed("v", "growth_by_size_quintile"))
           .crossJoin(growers.withColumnRenamed("v", "top_growing_artists"))
           .crossJoin(genres.withColumnRenamed("v", "genre_growth")))
    doc = doc.select(F.lit(when.isoformat()).alias("generated_at"), "summary", "growth_by_size_quintile",
                     F.coalesce("top_growing_artists", F.array()).alias("top_growing_artists"),
                     F.coalesce("genre_growth", F.array()).alias("genre_growth"))
    return doc.select(F.to_json(F.struct(*doc.columns)).alias("report"))


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-line JSON report as a text file (non-ASCII kept)."""
    report.coalesce(1).write.mode("errorifexists").text(path)


def weekly_refresh(spark: SparkSession, tables: Tables, pattern: str, run_date: dt.date, state_dir: str) -> DataFrame:
    """The scheduled run: load the week's responses, rebuild every table over the base
    snapshots plus the appended week, then publish the report.  Returns the run summary."""
    outcomes = run_weekly_load(spark, tables, run_date, f"{state_dir}/tables")
    counts = {r["outcome"]: r["n"] for r in outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    refreshed = TableState(tables, f"{state_dir}/tables")
    published = f"{state_dir}/published/{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    built = model_rebuild(spark, refreshed, pattern, f"{published}/models", as_of=run_date)
    report_path = f"{published}/stats_report"
    write_report(stats_report(RebuiltModels(refreshed, pattern, f"{published}/models", as_of=run_date)), report_path)
    steps = [("load", k, v, state_dir) for k, v in sorted(counts.items())]
    steps += [("rebuild", r["table"], r["rows"], r["path"]) for r in built.collect()]
    steps.append(("report", "stats_report", 1, report_path))
    return spark.createDataFrame(steps, "step string, item string, rows bigint, path string")


def artist_page_bundle(requests: DataFrame, m: Models) -> DataFrame:
    """For each profile request's slug, everything the artist page needs in one row:
    profile, series, neighbours and both comparisons."""
    from ..functions.ranking import checkpointed
    from ..operators import lookups
    # The five answers read the same serving tables; materialize them once (a rebuild
    # has them written already).
    if not isinstance(m, RebuiltModels):
        for name in ("profile_core", "indexed_timeseries", "top_neighbors", "cohort_weekly"):
            m.__dict__[name] = checkpointed(getattr(m, name))
    slugs = requests.where(F.col("endpoint") == "profile").select("request_id", "slug")
    fan = slugs.select("request_id", "slug", F.explode(F.array(*[F.struct(F.lit(e).alias("endpoint"), F.lit(v).alias("vs"))
                       for e, v in (("profile", None), ("timeseries", None), ("similar", None),
                                    ("compare", "genre"), ("compare", "similar"))])).alias("e")).select(
        "request_id", "slug", "e.endpoint", F.col("e.vs").cast("string").alias("vs"))
    prof = lookups.lookup_profiles(fan, m.profile_core)
    ts = lookups.lookup_timeseries(fan, m.profile_core, m.indexed_timeseries).select("request_id", "points")
    nb = lookups.lookup_neighbors(fan, m.profile_core, m.top_neighbors).select("request_id", "neighbors")
    coh = lookups.compare_to_cohort(fan, m.profile_core, m.indexed_timeseries, m.cohort_weekly).select(
        "request_id", F.struct("cohort_available", "points").alias("genre_cohort"))
    peers = lookups.compare_to_peers(fan, m.profile_core, m.indexed_timeseries, m.top_neighbors).select(
        "request_id", F.struct("cohort_available", "points").alias("similar_artists"))
    return (prof.join(ts, "request_id", "left").join(nb, "request_id", "left").join(coh, "request_id", "left")
            .join(peers, "request_id", "left"))
