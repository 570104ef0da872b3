"""Network proximity and growth drivers against dense solutions."""

import numpy as np
import pytest

from panelcast import jobs
from panelcast.operators import network


def proximity_by_walk(pairs, artists, large, jump=0.15):
    """Long-run share of steps per artist, from the whole transition matrix."""
    at = {a: i for i, a in enumerate(artists)}
    weights = np.zeros((len(at), len(at)))
    for a, b, w in pairs:
        weights[at[a], at[b]] = w
    home = np.array([a in large for a in artists]) / len(large)
    total = weights.sum(axis=1, keepdims=True)
    move = np.where(total > 0, (1 - jump) * weights / np.where(total > 0, total, 1) + jump * home, home)
    share = home
    for _ in range(3000):
        share = share @ move
    return dict(zip(artists, share))


def test_proximity_on_all_tables(spark, sf001):
    m = jobs.models(spark, sf001)
    sort = {r.artist_id: r.size_band_sort for r in m.artist_core.select("artist_id", "size_band_sort").collect()}
    pairs = [tuple(r) for r in m.symmetric_edges.collect() if r.artist_id in sort and r.similar_artist_id in sort and r.similarity_score > 0]
    want = proximity_by_walk(pairs, sorted(sort), {a for a, s in sort.items() if s >= 5})
    got = {r.artist_id: r.proximity for r in jobs.network_proximity(spark, sf001).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[a] == pytest.approx(want[a], rel=1e-3, abs=1e-300) for a in want)


def artists(spark, sorts):
    base = spark.createDataFrame([(a, str(s), s) for a, s in sorts.items()], "artist_id long, size_band string, size_band_sort int")
    return base, spark.createDataFrame([(a, float(a)) for a in sorts], "artist_id long, total_pct_growth double")


def edges(spark, pairs):
    both = [(a, b, w) for a, b, w in pairs] + [(b, a, w) for a, b, w in pairs]
    return spark.createDataFrame(both, "artist_id long, similar_artist_id long, similarity_score double")


def test_proximity_of_a_chain_a_lone_artist_and_strangers(spark):
    # 1 is large and heads a chain; 6 is large without neighbours; 7 and 8 only know each other.
    pairs = [(1, 2, 0.5), (2, 3, 0.9), (3, 4, 0.1), (4, 5, 1.0), (7, 8, 1.0), (2, 9, 0.0), (1, 99, 1.0)]
    sorts = {a: 5 if a in (1, 6) else 1 for a in range(1, 10)}
    got = {r.artist_id: r.proximity for r in network.network_proximity(edges(spark, pairs), *artists(spark, sorts)).collect()}
    inside = [(a, b, w) for a, b, w in pairs if b != 99]
    want = proximity_by_walk(inside + [(b, a, w) for a, b, w in inside], list(sorts), {1, 6})
    assert got[7] == got[8] == got[9] == 0
    assert all(got[a] == pytest.approx(want[a], rel=1e-3) for a in sorts)


def test_no_large_artist_and_no_edges(spark):
    base, profile = artists(spark, {1: 1, 2: 2})
    assert [r.proximity for r in network.network_proximity(edges(spark, [(1, 2, 1.0)]), base, profile).collect()] == [None, None]
    base, profile = artists(spark, {1: 6, 2: 2})
    none = edges(spark, [(1, 2, 1.0)]).limit(0)
    assert {r.artist_id: r.proximity for r in network.network_proximity(none, base, profile).collect()} == {1: 1.0, 2: 0.0}


def least_squares(rows):
    """Coefficients and standard errors over dummy columns, null where the data leave them open."""
    genres = sorted({r[0] for r in rows}, key=str)
    x = np.array([[np.log(s), larger, *[float(g == r) for r in genres]] for g, s, _, larger in rows])
    y = np.array([np.log(e / s) for _, s, e, _ in rows])
    inverse, rank = np.linalg.pinv(x.T @ x), np.linalg.matrix_rank(x)
    beta = inverse @ x.T @ y
    known = np.abs(np.diag(np.linalg.pinv(x) @ x) - 1) < 1e-6
    spare = len(y) - rank
    error = np.sqrt(np.diag(inverse) * ((y - x @ beta) ** 2).sum() / spare) if spare else [None] * len(beta)
    keys = [("size", None), ("larger_neighbors", None), *[("genre", g) for g in genres]]
    return {k: (b, e) if ok else (None, None) for k, b, e, ok in zip(keys, beta, error, known)}


def test_growth_drivers_on_all_tables(spark, sf001):
    m = jobs.models(spark, sf001)
    sort = {r.artist_id: r.size_band_sort for r in m.artist_core.select("artist_id", "size_band_sort").collect()}
    larger = dict.fromkeys(sort, 0)
    for r in m.symmetric_edges.collect():
        if r.artist_id in sort and sort.get(r.similar_artist_id, 0) > sort[r.artist_id]:
            larger[r.artist_id] += 1
    rows = [(r.primary_genre, r.starting_listeners, r.latest_listeners, larger[r.artist_id]) for r in m.profile_core.collect()
            if (r.weeks_tracked or 0) >= 6 and r.starting_listeners and r.latest_listeners]
    want = least_squares(rows)
    got = {(r.term, r.genre): (r.estimate, r.std_error) for r in jobs.growth_drivers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-9), key


@pytest.mark.parametrize("rows", [
    [("a", 10, 20, 0), ("a", 20, 30, 0), ("b", 10, 15, 0), (None, 40, 41, 0)],  # nobody has larger neighbours
    [("a", 10, 20, 0), ("a", 10, 25, 1), ("b", 1, 3, 0), ("b", 1, 4, 1), ("b", 1, 5, 1)],  # one size per genre
    [("a", 10, 20, 1), ("b", 30, 20, 0)],  # one artist per genre
])
def test_growth_drivers_that_the_data_leave_open(spark, rows):
    profile = spark.createDataFrame([(i, 9, s, e, g) for i, (g, s, e, _) in enumerate(rows)],
                                    "artist_id long, weeks_tracked int, starting_listeners long, latest_listeners long, primary_genre string")
    base = spark.createDataFrame([(i, 1) for i in range(len(rows))] + [(100, 2)], "artist_id long, size_band_sort int")
    pairs = edges(spark, [(i, 100, 1.0) for i, r in enumerate(rows) if r[3]] + [(100, 101, 1.0)])
    got = {(r.term, r.genre): (r.estimate, r.std_error) for r in network.growth_drivers(pairs, base, profile).collect()}
    want = least_squares(rows)
    for key, (estimate, error) in want.items():
        assert (got[key][0] is None) == (estimate is None), key
        assert got[key] == (pytest.approx(estimate, abs=1e-9), pytest.approx(error, abs=1e-7)) or estimate is None or error is None, key
