"""Growth per size band, worked by hand."""

import datetime as dt

from panelcast.operators import analyses


def test_band_growth_needs_six_weeks(spark):
    rows = [("<10k", 1, 6, 10.0), ("<10k", 1, 7, 0.05), ("<10k", 1, 9, -4.0), ("<10k", 1, 6, None), ("<10k", 1, 5, 900.0),
            ("1m+", 7, 6, 2.5), ("10-50k", 2, 3, 1.0)]
    summary = spark.createDataFrame(rows, "size_band string, size_band_sort int, weeks_tracked long, total_pct_growth double")
    got = {r.size_band: tuple(r)[1:] for r in analyses.band_growth(summary).collect()}
    # Of -4, 0.05 and 10: the mean is 2.0167, and nine tenths of the way lie at 0.05 + 0.8 * 9.95.
    assert got == {"<10k": (1, 4, 2.02, 0.05, 8.01), "1m+": (7, 1, 2.5, 2.5, 2.5)}


def test_band_trend_is_ordered_by_label_and_date(spark):
    first, second = dt.date(2026, 5, 3), dt.date(2026, 5, 10)
    weekly = spark.createDataFrame(
        [("50-100k", second, 110, 100, 2, 10, 10.0), ("10-50k", second, 9, 10, 1, -1, -10.0), ("50-100k", first, 100, None, 2, None, None)],
        "size_band string, snapshot_date date, total_listeners long, previous_total_listeners long, artist_count long, "
        "listener_delta long, listener_pct_change double")
    assert [tuple(r) for r in analyses.band_growth_trend(weekly).collect()] == [
        ("10-50k", second, 9, 1, -1, -10.0), ("50-100k", first, 100, 2, None, None), ("50-100k", second, 110, 2, 10, 10.0)]
