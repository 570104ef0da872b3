"""Batch lookups against direct reads of the serving tables, computed in Python."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from panelcast import jobs
from panelcast.operators import lookups
from panelcast.plans.rebuild import stats_report


@pytest.fixture(scope="module")
def model(spark, sf001):
    return jobs.models(spark, sf001)


def _slug_id(slug):
    m = re.fullmatch(r"([0-9]+)(-.*)?", slug or "", re.S)
    if not m:
        return None
    n = int(m.group(1))
    return n if 0 < n < 2 ** 63 else None


def test_lookup_profiles(spark, model):
    req = model.t.api_requests
    got = {r.request_id: r for r in lookups.lookup_profiles(req, model.artist_profile).collect()}
    prof = {r.artist_id: r for r in model.artist_profile.collect()}
    asked = req.where("endpoint = 'profile'").collect()
    assert set(got) == {r.request_id for r in asked}
    for r in asked:
        g, i = got[r.request_id], _slug_id(r.slug)
        if i is None:
            assert g.status == "invalid"
        elif i not in prof:
            assert g.status == "not_found"
        else:
            p = prof[i]
            assert (g.status, g.artist_id, g.slug, g.weeks_tracked) == ("ok", i, p.slug, p.weeks_tracked)
            assert g.name_norm == (p.name_norm if p.is_display_safe else None)
            assert g.insufficient_data == ((p.weeks_tracked or 0) < 3)


def test_lookup_timeseries_points_in_date_order(spark, model):
    out = lookups.lookup_timeseries(model.t.api_requests, model.artist_profile, model.indexed_timeseries)
    series = {}
    for r in model.indexed_timeseries.collect():
        series.setdefault(r.artist_id, []).append((r.snapshot_date, r.listeners_indexed))
    for r in out.where("status = 'ok'").collect():
        want = sorted(series.get(r.artist_id, []))
        assert [(p.snapshot_date, p.listeners_indexed) for p in r.points] == want


def test_lookup_neighbors_in_rank_order(spark, model):
    out = lookups.lookup_neighbors(model.t.api_requests, model.artist_profile, model.top_neighbors).collect()
    near = {}
    for r in model.top_neighbors.collect():
        near.setdefault(r.artist_id, []).append(
            (r.rank, r.similar_artist_id, r.slug, r.display_name, r.similarity_score, r.latest_listeners))
    assert len(out) == model.t.api_requests.where("endpoint = 'similar'").count()
    for r in out:
        assert r.neighbors is None if r.status != "ok" else [tuple(n) for n in r.neighbors] == sorted(near.get(r.artist_id, []))
    assert any(r.neighbors for r in out) and {r.status for r in out} == {"ok", "invalid", "not_found"}


def _q(vals, q):
    vals = sorted(Decimal(str(v)) for v in vals)
    if not vals:
        return None
    pos = Decimal(q) * (len(vals) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(vals) - 1)
    v = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
    return float(v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_compare_to_peers_quartiles(spark, model):
    out = lookups.compare_to_peers(model.t.api_requests, model.artist_profile, model.indexed_timeseries,
                                   model.top_neighbors).where("status = 'ok'").collect()
    assert out
    peers = {}
    for r in model.top_neighbors.collect():
        peers.setdefault(r.artist_id, []).append(r.similar_artist_id)
    idx = {(r.artist_id, r.snapshot_date): r.listeners_indexed for r in model.indexed_timeseries.collect()}
    for r in out:
        for p in r.points:
            vals = [idx[(b, p.snapshot_date)] for b in peers.get(r.artist_id, []) if (b, p.snapshot_date) in idx]
            vals = [v for v in vals if v is not None]
            assert p.cohort_count == len(vals)
            assert (p.p25, p.median, p.p75) == (_q(vals, "0.25"), _q(vals, "0.5"), _q(vals, "0.75"))
        assert r.cohort_available == any(p.median is not None for p in r.points)


def test_compare_to_cohort_matches_cohort_table(spark, model):
    out = lookups.compare_to_cohort(model.t.api_requests, model.artist_profile, model.indexed_timeseries,
                                    model.cohort_weekly).collect()
    assert {r.status for r in out} <= {"ok", "invalid", "not_found"}
    cohorts = {(r.cohort_type, r.cohort_key, r.snapshot_date): r for r in model.cohort_weekly.collect()}
    prof = {r.artist_id: r for r in model.artist_profile.collect()}
    vs = {r.request_id: r.vs for r in model.t.api_requests.where("endpoint = 'compare'").collect()}
    for r in out:
        if r.status != "ok":
            continue
        p = prof[r.artist_id]
        key = p.primary_genre if vs[r.request_id] == "genre" else p.size_band
        for pt in r.points:
            c = cohorts.get((vs[r.request_id], key, pt.snapshot_date))
            assert pt.median == (c.median_indexed if c else None)
            assert pt.cohort_count == (c.artist_count if c else None)


def test_stats_report_document(spark, model):
    doc = json.loads(stats_report(model).first().report)
    assert set(doc) == {"generated_at", "summary", "growth_by_size_quintile", "top_growing_artists", "genre_growth"}
    assert [q["quintile"] for q in doc["growth_by_size_quintile"]] == [1, 2, 3, 4, 5]
    growth = [a["total_pct_growth"] for a in doc["top_growing_artists"]]
    assert growth == sorted(growth, reverse=True) and len(growth) <= 10
    assert doc["summary"]["latest_snapshot"] == "2026-08-16"


def test_neighbor_growth_gap_brute_force(spark, model):
    from panelcast.operators.analyses import neighbor_growth_gap
    got = {r.artist_id: r for r in neighbor_growth_gap(model.profile_core, model.top_neighbors).collect()}
    growth = {r.artist_id: r.total_pct_growth for r in model.profile_core.collect()}
    nbs = {}
    for r in model.top_neighbors.collect():
        if r.total_pct_growth is not None:
            nbs.setdefault(r.artist_id, []).append(r.total_pct_growth)
    assert set(got) == {a for a, g in growth.items() if g is not None}
    for a, r in got.items():
        vals = nbs.get(a, [])
        assert r.neighbor_count == len(vals)
        med = _q(vals, "0.5")
        assert r.neighbor_median_growth == med
        if med is None:
            assert r.growth_gap is None
        else:
            want = float((Decimal(str(growth[a])) - Decimal(str(med))).quantize(Decimal("0.01")))
            assert r.growth_gap == want


def test_bundle_from_rebuild_equals_direct(spark, sf001, tmp_path):
    out = str(tmp_path / "rebuild")
    jobs.model_rebuild(spark, sf001, out_dir=out).collect()
    direct = jobs.artist_page_bundle(spark, sf001)
    rebuilt = jobs.artist_page_bundle(spark, sf001, rebuild_dir=out)
    cols = ["request_id", "status", "artist_id", "slug", "weeks_tracked", "points", "neighbors"]
    a, b = direct.select(*cols), rebuilt.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
