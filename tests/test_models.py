"""Hand-worked cases of the growth models, on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators import entities, growth, panel as P, serving

D = dt.date


def _snaps(spark, rows):
    return spark.createDataFrame(rows, "id long, artist_id long, listeners long, playcount long, snapshot_date date")


def _artists(spark, rows):
    return spark.createDataFrame(
        [(i, n, None, dt.datetime(2026, 1, 1), None, None) for i, n in rows],
        "id long, name string, mbid string, created_at timestamp, last_error_code int, last_error_at timestamp")


def test_three_windows_give_three_answers(spark):
    s = _snaps(spark, [(1, 1, 9000, 1, D(2026, 4, 27)), (2, 1, 10000, 1, D(2026, 5, 3)),
                       (3, 1, 11000, 1, D(2026, 5, 10)), (4, 1, 12100, 1, D(2026, 5, 17))])
    a = _artists(spark, [(1, "Solo")])
    panel = P.snapshot_panel(s)
    base = entities.artist_base(a, panel, "darn").first()
    assert (base.size_band, base.weeks_tracked) == ("<10k", 4)
    charts = spark.createDataFrame([], "id long, artist_id long, rank int, page int, snapshot_date date")
    summ = growth.artist_growth_summary(a, panel, charts).first()
    assert (summ.starting_count, summ.weeks_tracked, summ.total_pct_growth) == (10000, 3, 21.0)
    weekly = [r.listener_pct_change for r in growth.listener_growth(panel).orderBy("snapshot_date").collect()]
    assert weekly == [None, 10.0, 10.0]
    ts = serving.indexed_timeseries(panel, D(2026, 5, 10)).orderBy("snapshot_date").collect()
    assert [r.listeners_indexed for r in ts] == [100.0, 110.0]
    g = serving.series_growth(serving.indexed_timeseries(panel, D(2026, 5, 10))).first()
    assert (g.starting_listeners, g.weeks_tracked, g.total_pct_growth) == (11000, 2, 10.0)


def test_panel_keeps_lowest_id_and_endpoints_by_date(spark):
    s = _snaps(spark, [(5, 1, 100, 1, D(2026, 5, 3)), (5, 1, 100, 1, D(2026, 5, 3)), (9, 1, 999, 1, D(2026, 5, 3)),
                       (6, 1, 150, 1, D(2026, 5, 10)), (7, 1, 120, 1, D(2026, 5, 17))])
    e = P.series_endpoints(P.snapshot_panel(s)).first()
    assert (e.starting_listeners, e.latest_listeners, e.weeks_tracked) == (100, 120, 3)


def test_size_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (9999, 10000, 249999, 250000, 1000000)], "starting_listeners long")
    got = [r.size_band_sort for r in entities.with_size_band(df).collect()]
    assert got == [1, 2, 4, 5, 7]


def test_chart_position(spark):
    a = _artists(spark, [(1, "A"), (2, "B")])
    c = spark.createDataFrame([(1, 1, 2, 3, D(2026, 5, 3)), (2, 1, 2, 3, D(2026, 5, 3))],
                              "id long, artist_id long, rank int, page int, snapshot_date date")
    got = {r.artist_id: r.global_rank for r in entities.chart_position(a, c).collect()}
    assert got == {1: 12, 2: None}


def test_one_observation_growth(spark):
    s = _snaps(spark, [(1, 1, 50, 1, D(2026, 4, 26)), (2, 1, 100, 1, D(2026, 5, 3)), (3, 2, 10, 1, D(2026, 5, 3))])
    a = _artists(spark, [(1, "A"), (2, "B")])
    charts = spark.createDataFrame([], "id long, artist_id long, rank int, page int, snapshot_date date")
    got = {r.artist_id: r.total_pct_growth for r in growth.artist_growth_summary(a, P.snapshot_panel(s), charts).collect()}
    assert got == {1: 0.0, 2: 0.0}
    ts = serving.indexed_timeseries(P.snapshot_panel(s), D(2026, 5, 3))
    g = {r.artist_id: r.total_pct_growth for r in serving.series_growth(ts).collect()}
    assert g == {1: None, 2: None}


def test_symmetric_edges(spark):
    e = spark.createDataFrame([(1, 2, 0.4), (2, 1, 0.9), (1, 1, 1.0), (1, None, 0.5)],
                              "artist_id long, similar_artist_id long, similarity_score double")
    got = sorted(tuple(r) for r in serving.symmetric_edges(e).collect())
    assert got == [(1, 2, 0.9), (2, 1, 0.9)]


def test_peer_ranks(spark):
    core = spark.createDataFrame([(1, "b", "g", 1.0), (2, "b", "g", 1.0), (3, "b", "g", 2.0), (4, "c", None, 5.0),
                                  (5, "c", None, None)],
                                 "artist_id long, size_band string, primary_genre string, total_pct_growth double")
    got = {r.artist_id: (r.pct_rank_in_size_band, r.pct_rank_in_genre)
           for r in serving.peer_percent_ranks(core).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 1.0), 4: (0.0, None), 5: (None, None)}


def test_small_cohort_weeks_are_dropped_before_numbering(spark):
    dates = [D(2026, 5, 10), D(2026, 5, 17), D(2026, 5, 24)]
    sizes = [20, 19, 20]
    mem = spark.createDataFrame([(i, "all", "all") for i in range(20)], "artist_id long, cohort_type string, cohort_key string")
    rows = [(i, d, 100.0, None) for d, n in zip(dates, sizes) for i in range(n)]
    series = spark.createDataFrame(rows, "artist_id long, snapshot_date date, listeners_indexed double, listener_pct_change double")
    got = [(r.snapshot_date, r.week_number) for r in serving.cohort_weekly(mem, series).orderBy("snapshot_date").collect()]
    assert got == [(dates[0], 1), (dates[2], 2)]
    assert serving.cohort_weekly(mem, series).where(F.col("median_indexed") != 100.0).count() == 0
