"""The snapshot panel and per-artist endpoints.

The raw snapshot table carries replayed rows (same id) and re-fetched rows for a
week that already has one.  The panel keeps one row per (artist_id, snapshot_date):
the row with the lowest id, i.e. the first value written for that week.

The panel is hash-partitioned on ``artist_id`` once; the dedupe aggregate, every
per-artist window (``lag``, ``first``, ``row_number``) and the per-artist endpoint
aggregates downstream reuse that partitioning instead of shuffling again.  A series
holds at most one row per week, so no artist can skew a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PANEL_COLUMNS = ("id", "artist_id", "snapshot_date", "listeners", "playcount")


def snapshot_panel(snapshots: DataFrame) -> DataFrame:
    """One row per (artist_id, snapshot_date), the lowest id winning."""
    s = snapshots.select(*PANEL_COLUMNS).where(F.col("artist_id").isNotNull() & F.col("snapshot_date").isNotNull())
    return (s.repartition("artist_id")
            .groupBy("artist_id", "snapshot_date")
            .agg(F.min("id").alias("id"),
                 F.min_by("listeners", "id").alias("listeners"),
                 F.min_by("playcount", "id").alias("playcount"))
            .select(*PANEL_COLUMNS))


def series_endpoints(panel: DataFrame) -> DataFrame:
    """First and latest dates and values by date (not minima or maxima: counts can be
    revised down) and the number of distinct weeks, per artist."""
    return panel.groupBy("artist_id").agg(
        F.min("snapshot_date").alias("first_snapshot_date"),
        F.max("snapshot_date").alias("latest_snapshot_date"),
        F.count(F.lit(1)).alias("weeks_tracked"),
        F.min_by("listeners", "snapshot_date").alias("starting_listeners"),
        F.max_by("listeners", "snapshot_date").alias("latest_listeners"),
        F.max_by("playcount", "snapshot_date").alias("latest_playcount"),
    )


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Each artist's newest listener and play counts and their date."""
    return panel.groupBy("artist_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("listeners", "snapshot_date").alias("listeners"),
        F.max_by("playcount", "snapshot_date").alias("playcount"),
    )


def first_date(snapshots: DataFrame, on_or_after=None) -> DataFrame:
    """One row, ``_d0``: the panel's earliest date (optionally from ``on_or_after``), read from
    the raw table's date column with a partial aggregate; the same dates as the panel's,
    without shuffling the panel a second time."""
    s = snapshots.where(F.col("artist_id").isNotNull() & F.col("snapshot_date").isNotNull())
    if on_or_after is not None:
        s = s.where(F.col("snapshot_date") >= F.lit(on_or_after))
    return s.agg(F.min("snapshot_date").alias("_d0"))


def artist_window() -> Window:
    return Window.partitionBy("artist_id").orderBy("snapshot_date")
