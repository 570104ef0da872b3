"""Growth, cohort and engagement queries against plain Python over whole tables, and worklists worked by hand."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from panelcast import jobs
from panelcast.operators import loads, momentum
from panelcast.sources.tables import SCHEMAS, Tables

START, DAY = dt.date(2026, 5, 10), dt.date(2026, 8, 2)


def rounded(x, places=2):
    """Half away from zero."""
    scaled = abs(x) * 10 ** places
    return None if x is None else float(Fraction(int(scaled + Fraction(1, 2)), 10 ** places)) * (1 if x >= 0 else -1)


def quantile(values, q):
    values, at = sorted(values), Fraction(q) * (len(values) - 1)
    low = int(at)
    return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (at - low)


@pytest.fixture(scope="module")
def panel(spark, sf001):
    """artist -> its snapshots (date, listeners, playcount) in order, the lowest id of each week."""
    found = {}
    for r in Tables(spark, sf001).artist_snapshots.orderBy("id").collect():
        found.setdefault((r.artist_id, r.snapshot_date), (r.listeners, r.playcount))
    out = defaultdict(list)
    for (artist, date), counts in sorted(found.items()):
        out[artist].append((date, *counts))
    return out


@pytest.fixture(scope="module")
def series(panel):
    return {a: kept for a, rows in panel.items() if (kept := [r for r in rows if r[0] >= START])}


def changes(rows):
    return [(b[0], Fraction(rounded(Fraction(100 * (b[1] - a[1]), a[1]))).limit_denominator(100)) for a, b in zip(rows, rows[1:]) if a[1]]


def test_growth_by_quintile(spark, sf001, series):
    starts = sorted((r[0][1], a) for a, r in series.items() if r[0][1] > 0)
    small, more = divmod(len(starts), 5)
    want = []
    for tile in range(5):
        size = small + (tile < more)
        part, starts = starts[:size], starts[size:]
        growth = [Fraction(100 * (series[a][-1][1] - s), s) for s, a in part]
        want.append((tile + 1, size, part[0][0], part[-1][0], rounded(sum(growth) / size), rounded(quantile(growth, Fraction(1, 2))),
                     rounded(quantile(growth, Fraction(9, 10)))))
    assert [tuple(r) for r in jobs.growth_by_quintile(spark, sf001).orderBy("listener_quintile").collect()] == want


def test_cohort_weekly(spark, sf001, series):
    first = min(r[0][0] for r in series.values())
    groups = defaultdict(list)
    for m in jobs.cohort_membership(spark, sf001).collect():
        assert series[m.artist_id][0][0] == first
        by_date = dict(changes(series[m.artist_id]))
        start = series[m.artist_id][0][1]
        for date, listeners, _ in series[m.artist_id]:
            index = Fraction(rounded(Fraction(100 * listeners, start))).limit_denominator(100) if start else None
            groups[m.cohort_type, m.cohort_key, date].append((index, by_date.get(date)))
    want, week = [], defaultdict(int)
    for key, rows in sorted(groups.items()):
        if len(rows) >= 20:
            week[key[:2]] += 1
            index, change = ([r[i] for r in rows if r[i] is not None] for i in (0, 1))
            want.append((*key, week[key[:2]], len(rows), *[rounded(quantile(index, Fraction(q, 4))) for q in (1, 2, 3)],
                         rounded(quantile(change, Fraction(1, 2))) if change else None))
    assert sorted(tuple(r) for r in jobs.cohort_weekly(spark, sf001).collect()) == want and want


def test_worklists(spark):
    # Artist 1 is done, 2 is dead, 3 to 5 are tracked in one way each, 6 is only a similarity target.
    t = {"artists": [(i, f"a{i}", None, None, 6 if i == 2 else None, None) for i in range(1, 7)],
         "artist_snapshots": [(1, 1, 5, 5, DAY), (2, 2, 5, 5, DAY - dt.timedelta(7))],
         "weekly_charts": [(1, 3, 2, 3, DAY), (2, 3, 1, 2, DAY), (3, 1, 1, 1, DAY)], "genre_artists": [(1, 1, 4, 1, DAY)],
         "country_artists": [(1, 1, 5, 1, DAY), (2, 1, 99, 1, DAY)], "artist_similarities": [(1, 4, 6, "a6", None, 0.5, DAY)]}
    t = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in t.items()}
    tables = [t[n] for n in ("artists", "artist_snapshots", "weekly_charts", "genre_artists", "country_artists")]
    assert sorted(r.id for r in loads.snapshot_worklist(*tables, DAY).collect()) == [3, 4, 5]
    assert sorted(r.id for r in loads.snapshot_worklist(*tables, DAY, limit=2).collect()) == [3, 4]
    todo = loads.similarity_worklist(*tables, t["artist_similarities"]).orderBy("position").collect()
    assert [(r.position, r.id, r.best_position) for r in todo] == [(1, 1, 1), (2, 3, 6), (3, 2, 999999), (4, 5, 999999)]


def test_growth_breaks(spark, sf001, series):
    want = {}
    for artist, rows in series.items():
        if len(rows) < 6:
            continue
        c = changes(rows)
        v, n = [x for _, x in c], len(c)
        want[artist] = (None,) * 4
        if n > 1 and len(set(v)) > 1:
            mean = sum(v) / n
            k = max(range(1, n), key=lambda k: (abs(sum(v[:k]) - k * mean), -k))
            a, b = sum(v[:k]) / k, sum(v[k:]) / (n - k)
            want[artist] = c[k][0], float(a), float(b), float(Fraction(k * (n - k), n) * (a - b) ** 2 / sum((x - mean) ** 2 for x in v))
    got = {r.artist_id: tuple(r)[1:] for r in jobs.growth_breaks(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for artist, w in want.items():
        assert got[artist][0] == w[0] and (w[0] is None or got[artist][1:] == pytest.approx(w[1:]))
    # Two flat levels are a perfect break; a flat series has none.
    flat = [(a, START + dt.timedelta(7 * i), None if not i else 2.0 if i < 4 or a == 2 else 5.0) for a in (1, 2) for i in range(8)]
    made = momentum.growth_breaks(spark.createDataFrame(flat, "artist_id long, snapshot_date date, listener_pct_change double"))
    assert {tuple(r) for r in made.collect()} == {(1, START + dt.timedelta(28), 2.0, 5.0, 1.0), (2, None, None, None, None)}


def test_chart_entry_growth(spark, sf001, panel):
    charted = defaultdict(set)
    for r in Tables(spark, sf001).weekly_charts.collect():
        charted[r.snapshot_date].add(r.artist_id)
    dates, want = sorted(charted), set()
    for before, date in zip(dates, dates[1:]):
        for artist in charted[date] - charted[before]:
            at = [max((r for r in panel.get(artist, []) if r[0] <= date + dt.timedelta(d)), default=None) for d in (-28, 0, 28)]
            growth = [rounded(Fraction(700 * (b[1] - a[1]), a[1] * (b[0] - a[0]).days)) if a and b and a[0] < b[0] and a[1] else None
                      for a, b in zip(at, at[1:])]
            want.add((artist, date, *[s and s[1] for s in at], *growth))
    assert {tuple(r) for r in jobs.chart_entry_growth(spark, sf001).collect()} == want and want


def test_weekly_engagement(spark, sf001, series):
    bands = {r.artist_id: (r.size_band, r.size_band_sort) for r in jobs.size_bands(spark, sf001).collect()}
    values = defaultdict(list)
    for artist, rows in series.items():
        for a, b in zip(rows, rows[1:]):
            if a[1]:
                values[b[0], *bands[artist]].append(Fraction(7 * (b[2] - a[2]), a[1] * (b[0] - a[0]).days))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.weekly_engagement(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for key, v in values.items():
        assert got[key] == pytest.approx((len(v), *[float(quantile(v, Fraction(q, 4))) for q in (1, 2, 3)]))
