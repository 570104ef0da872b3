"""Hand-worked cases of rollups and breakdowns, on small tables built here."""

import datetime as dt

from panelcast.operators import rollups, serving
from panelcast.operators.panel import snapshot_panel

D = dt.date


def _snaps(spark, rows):
    return spark.createDataFrame([(i, a, n, 2 * n, d) for i, (a, n, d) in enumerate(rows)],
                                 "id long, artist_id long, listeners long, playcount long, snapshot_date date")


def test_monthly_rollup_spans_missing_months(spark):
    snaps = _snaps(spark, [(1, 100, D(2026, 1, 4)), (1, 150, D(2026, 1, 25)), (1, 300, D(2026, 3, 1)),
                           (2, 50, D(2026, 1, 11)), (9, 7, D(2026, 1, 11))])
    artists = spark.createDataFrame([(1,), (2,)], "id long")
    got = {(r.scope, r.scope_key, r.month): (r.listeners, r.artist_count, r.previous_listeners, r.listener_pct_change)
           for r in rollups.monthly_rollup(artists, snapshot_panel(snaps)).collect()}
    band = next(k for s, k, _ in got if s == "size_band")
    assert got == {("artist", "1", D(2026, 1, 1)): (150, 1, None, None), ("artist", "1", D(2026, 3, 1)): (300, 1, 150, 100.0),
                   ("artist", "2", D(2026, 1, 1)): (50, 1, None, None),
                   ("size_band", band, D(2026, 1, 1)): (200, 2, None, None), ("size_band", band, D(2026, 3, 1)): (300, 1, 200, 50.0)}


def test_coverage_counts_gaps_and_missed_runs(spark):
    snaps = _snaps(spark, [(1, 1, D(2026, 1, 4)), (1, 1, D(2026, 1, 7)), (1, 1, D(2026, 1, 25)), (2, 1, D(2026, 1, 11))])
    got = [tuple(r) for r in rollups.weekly_panel_coverage(snaps).orderBy("week").collect()]
    assert got == [(D(2026, 1, 4), 1, 1, 0, 0, False), (D(2026, 1, 11), 1, 1, 1, 1, False),
                   (D(2026, 1, 18), 0, 0, 0, 1, True), (D(2026, 1, 25), 1, 0, 1, 0, False)]
    assert rollups.weekly_panel_coverage(snaps.limit(0)).count() == 0


def test_growth_patterns(spark):
    counts = {1: [100, 100, 110, 110, 220, 440], 2: [100, 90, 80, 70, 60, 50], 3: [1, 2, 3, 4, 5]}
    snaps = _snaps(spark, [(a, n, D(2026, 5, 10) + dt.timedelta(7 * i)) for a, ns in counts.items() for i, n in enumerate(ns)])
    got = {r.artist_id: tuple(r)[1:] for r in rollups.growth_patterns(serving.indexed_timeseries(snapshot_panel(snaps))).collect()}
    assert got == {1: (5, D(2026, 6, 14), 0.6471, 5.0, 100.0, "accelerating"),
                   2: (5, None, None, -10.56, -15.48, "decelerating")}


def test_growth_by_country_and_by_size_within_genres(spark):
    summary = spark.createDataFrame([(1, 2, 10, 1.0, 6), (2, 4, 20, 2.01, 7), (3, 5, 31, 9.0, 8), (4, 1, 5, 50.0, 5)],
                                    "artist_id long, size_band_sort int, ending_count long, total_pct_growth double, weeks_tracked long")
    named = spark.createDataFrame([(7, "x", "x"), (8, "y", "y")], "id long, country string, genre string")
    members = spark.createDataFrame([(7, 7, a, 1) for a in (1, 2, 3, 3, 4)] + [(8, 8, 4, 1), (9, 9, 1, 1)],
                                    "country_id long, genre_id long, artist_id long, rank_in_genre int")
    assert [tuple(r) for r in rollups.country_growth(summary, members, named).collect()] == [(7, "x", 3, 2, 4.0, 2.01, 20.33)]
    got = rollups.size_effect_by_genre(summary, members, named, min_artists=3).collect()
    assert [tuple(r) for r in got] == [("x", 2, 1, 1.51, 9.0, -7.5)]
