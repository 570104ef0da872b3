"""Approximate percentiles and band quantiles stay within their stated error."""

import numpy as np

from panelcast import jobs


def test_approx_percentile_within_error_and_monotone(spark, sf001):
    approx = jobs.approx_listener_percentile(spark, sf001)
    exact = jobs.listener_percentile(spark, sf001).withColumnRenamed("listener_percentile", "exact")
    rows = approx.join(exact.drop("latest_listeners"), "artist_id").orderBy("latest_listeners").collect()
    assert len(rows) == exact.count()
    assert max(abs(r.listener_percentile - r.exact) for r in rows) <= 0.001 + 1e-9
    vals = [(r.latest_listeners, r.listener_percentile) for r in rows]
    for (v1, p1), (v2, p2) in zip(vals, vals[1:]):
        assert p2 >= p1 and (v1 != v2 or p1 == p2)
    assert all(0.0 <= p <= 1.0 for _, p in vals)


def test_approx_band_quantiles_rank_error(spark, sf001):
    base = jobs.artist_base(spark, sf001).select("size_band", "latest_listeners").toPandas()
    got = jobs.approx_band_quantiles(spark, sf001).collect()
    for r in got:
        vals = np.sort(base[base.size_band == r.size_band].latest_listeners.to_numpy())
        n = len(vals)
        qs = [r.p25, r.median, r.p75, r.p90]
        assert qs == sorted(qs)
        for q, v in zip((0.25, 0.5, 0.75, 0.9), qs):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
