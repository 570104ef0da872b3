"""When growth changes: around an artist's entry into the chart, at a break in its series, and in weekly plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.ranking import exact_quantiles
from .panel import artist_window


def chart_entries(charts: DataFrame) -> DataFrame:
    """artist_id, entry_date: artists charted on a chart date but not on the one before.  The first chart
    date has no entries, and repeated chart rows don't matter."""
    charted = charts.select("artist_id", "snapshot_date").distinct()
    # One row per chart date, so this window is small.
    dates = charted.select("snapshot_date").distinct().withColumn("before", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    listed_before = charted.withColumnRenamed("snapshot_date", "before")
    return (charted.join(dates.where("before is not null"), "snapshot_date").join(listed_before, ["artist_id", "before"], "left_anti")
            .select("artist_id", F.col("snapshot_date").alias("entry_date")))


def chart_entry_growth(charts: DataFrame, panel: DataFrame, days: int = 28) -> DataFrame:
    """Listener growth per week in the ``days`` before and after each chart entry.

    The three counts come from the latest snapshot on or before each date, null without one.  A growth is in
    percent of the earlier count, by the days between the two snapshots; null if one is missing, both are the
    same, or the earlier count is 0."""
    joined = chart_entries(charts).join(panel.select("artist_id", "snapshot_date", "listeners"), "artist_id", "left")
    moments = {"before": -days, "at": 0, "after": days}
    latest = joined.groupBy("artist_id", "entry_date").agg(*[
        F.max(F.when(F.col("snapshot_date") <= F.date_add("entry_date", shift), F.struct("snapshot_date", "listeners"))).alias(name)
        for name, shift in moments.items()])

    def growth(start: str, end: str) -> Column:
        first, last = F.col(f"{start}.listeners"), F.col(f"{end}.listeners")
        apart = F.datediff(f"{end}.snapshot_date", f"{start}.snapshot_date")
        return F.when((apart > 0) & (first > 0), round_ratio((last - first) * 7, first * apart, 2, scale=100).cast("double"))

    return latest.select("artist_id", "entry_date", *[F.col(f"{m}.listeners").alias(f"listeners_{m}") for m in moments],
                         growth("before", "at").alias("growth_before"), growth("at", "after").alias("growth_after"))


def growth_breaks(series: DataFrame, min_weeks: int = 6) -> DataFrame:
    """The week in which each artist's weekly growth moved to another level.

    Over an artist's n changes, the break follows the change k at which the running sum lies farthest from k
    times the mean (the first such k).  break_date is the date of the next change; before_pct_change and
    after_pct_change are the means on both sides; clarity is the share of all variation that the two levels
    explain.  Changes have two decimals, so everything is compared in whole hundredths.  Artists with fewer than
    ``min_weeks`` rows are left out; without a break the figures are null."""
    w = artist_window()
    whole, so_far = Window.partitionBy("artist_id"), w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = series.select("artist_id", "snapshot_date", F.round(F.col("listener_pct_change") * 100).cast("bigint").alias("c"))
    rows = rows.select(
        "artist_id", "c", F.count("*").over(whole).alias("weeks"), F.count("c").over(whole).alias("n"), F.sum("c").over(whole).alias("total"),
        F.count("c").over(so_far).alias("k"), F.sum("c").over(so_far).alias("run"),
        F.min(F.when(F.col("c").isNotNull(), F.col("snapshot_date"))).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("next"))
    gap = F.col("n") * F.col("run") - F.col("k") * F.col("total")
    at = F.when(F.col("c").isNotNull() & (F.col("k") < F.col("n")), F.struct(F.abs(gap).alias("gap"), (-F.col("k")).alias("order"), "k", "run", "next"))
    wide = F.col("c").cast("decimal(18,0)")
    found = rows.where(F.col("weeks") >= min_weeks).groupBy("artist_id").agg(
        F.max("n").alias("n"), F.max("total").alias("total"), F.sum(wide * wide).alias("squares"), F.max(at).alias("b"))
    spread = F.col("n") * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")
    left = F.col("n") - F.col("b.k")
    figures = {"break_date": F.col("b.next"), "before_pct_change": F.col("b.run") / (F.col("b.k") * 100),
               "after_pct_change": (F.col("total") - F.col("b.run")) / (left * 100),
               "clarity": F.pow(F.col("b.gap").cast("double"), F.lit(2.0)) / (F.col("b.k") * left) / spread.cast("double")}
    return found.select("artist_id", *[F.when(spread > 0, c).alias(name) for name, c in figures.items()])


def weekly_engagement(series: DataFrame, bands: DataFrame) -> DataFrame:
    """Quartiles of the plays gained per listener and week, per date and size band.

    Each row of ``series`` is set against the artist's row before it, also across missing weeks; rows after a
    count of 0 listeners are left out, and counts revised down stay negative.  ``bands`` has each artist's band."""
    w = artist_window()
    gained = F.col("playcount") - F.lag("playcount").over(w)
    rows = series.select("artist_id", "snapshot_date", gained.alias("gained"), F.lag("listeners").over(w).alias("listeners"),
                         F.datediff("snapshot_date", F.lag("snapshot_date").over(w)).alias("days")).where("listeners > 0")
    values = rows.join(bands.select("artist_id", "size_band", "size_band_sort"), "artist_id").select(
        "snapshot_date", "size_band", "size_band_sort", (F.col("gained") / F.col("listeners") * 7 / F.col("days")).alias("plays"))
    names = [f"{q}_weekly_plays" for q in ("p25", "median", "p75")]
    found = exact_quantiles(values, "plays", ["snapshot_date", "size_band", "size_band_sort"], [0.25, 0.5, 0.75], names, "double")
    return found.select("snapshot_date", "size_band", "size_band_sort", F.col("n").alias("artists"), *[F.col(c).cast("double").alias(c) for c in names])
