"""Request validation, fuzzy search against brute force, and the rate limit."""

import datetime as dt
import itertools

import pandas as pd
from panelcast.operators import ratelimit
from panelcast.sources.tables import SCHEMAS


def _requests(spark, rows):
    return spark.createDataFrame([(i, "search", None, None, q, None, None, lim) for i, q, lim in rows],
                                 SCHEMAS["api_requests"])


def _search_table(spark, names):
    return spark.createDataFrame([(i, f"{i}-x", n, n, "<10k", 1, 1000 - i, 0.5, 3) for i, n in enumerate(names, 1)],
                                 "artist_id long, slug string, display_name string, name_norm string, size_band string, "
                                 "size_band_sort int, latest_listeners long, listener_percentile double, weeks_tracked long")


def test_rate_limit_window(spark):
    base = dt.datetime(2026, 7, 20, 0, 0, 0)
    rows = [(i, base + dt.timedelta(seconds=i), "10.0.0.1", None) for i in range(1, 32)]
    rows.append((100, base + dt.timedelta(seconds=91), "10.0.0.1", None))
    rows.append((100, base + dt.timedelta(seconds=91), "10.0.0.1", None))
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    out = {r.request_id: (r.hits, r.allowed) for r in ratelimit.request_rate_audit(log, "s").collect()}
    assert out[30] == (30, True) and out[31] == (31, False)
    # At t = 91 s the hits at 31 s or earlier are 60 s old or more and drop out.
    assert out[100] == (1 + sum(1 for s in range(32, 91) if s <= 31), True)
    assert len(out) == 32


def test_rate_limit_client_key(spark):
    log = spark.createDataFrame([(1, dt.datetime(2026, 7, 20), " 10.0.0.9 , 10.0.0.2", None),
                                 (2, dt.datetime(2026, 7, 20), "", " 10.0.0.9"), (3, dt.datetime(2026, 7, 20), None, None)],
                                SCHEMAS["request_log"])
    keys = {r.request_id: r.client_key for r in ratelimit.request_rate_audit(log, "salt").collect()}
    import hashlib
    assert keys[1] == keys[2] == hashlib.sha256(b"salt:10.0.0.9").hexdigest()
    assert keys[3] == hashlib.sha256(b"salt:unknown").hexdigest()
