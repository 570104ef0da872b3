"""Streams equal their batch forms; a restart or a replayed file adds nothing."""

import datetime as dt
import json
import os
import shutil
import uuid

from pyspark.sql import functions as F
from panelcast.operators import ratelimit
from panelcast.sources.tables import Tables
from panelcast.streaming import ratelimit as rate_streaming
from panelcast.streaming.ratelimit import run_rate_stream


def test_rate_stream_equals_audit(spark, sf001, tmp_path):
    landing = tmp_path / "log"
    landing.mkdir()
    shutil.copy(os.path.join(sf001, "request_log.parquet"), landing / "part-0.parquet")
    got = run_rate_stream(spark, str(landing), str(tmp_path / "out"), "s")
    want = ratelimit.request_rate_audit(Tables(spark, sf001).request_log, "s")
    diff = got.alias("a").join(want.alias("b"), "request_id", "full").where(
        "not (a.hits <=> b.hits) or not (a.client_key <=> b.client_key) or not (a.allowed <=> b.allowed)")
    assert diff.count() == 0


def test_rate_stream_spreads_a_busy_client(spark, tmp_path, monkeypatch):
    count_hits = rate_streaming._count_hits

    def count_few(t, window_us):
        assert len(t) <= 800, "too many hits of one client in one group"
        return count_hits(t, window_us)

    monkeypatch.setattr(rate_streaming, "_count_hits", count_few)
    # A hit every five seconds for almost two hours; every other one lands late, in a second file.
    log = spark.range(1360).select(F.col("id").alias("request_id"), F.timestamp_seconds(1_785_545_000 + 5 * F.col("id")).alias("ts"),
                                   F.lit("10.0.0.1").alias("forwarded_for"), F.lit(None).cast("string").alias("real_ip"))
    for part in (0, 1):
        log.where(F.col("request_id") % 2 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    got = run_rate_stream(spark, str(tmp_path / "log"), str(tmp_path / "out"), "s", max_files_per_trigger=1)
    want = ratelimit.request_rate_audit(log, "s")
    assert got.count() == 1360 and got.select(want.columns).exceptAll(want).count() == 0


def test_rate_stream_survives_a_late_hit_of_an_idle_client(spark, tmp_path):
    # The second file moves the stream's time on by a day; the third brings hits from before it.
    start = 1_785_545_000
    files = [[(1, start, "10.0.0.1"), (2, start + 5, "10.0.0.2")], [(3, start + 86_400, "10.0.0.3")],
             [(4, start + 1, "10.0.0.1"), (5, start + 86_401, "10.0.0.3"), (6, start + 79_150, "10.0.0.1")],
             [(7, start + 86_402, "10.0.0.3")]]
    for i, rows in enumerate(files):
        log = spark.createDataFrame(rows, "request_id long, s long, forwarded_for string").select(
            "request_id", F.timestamp_seconds("s").alias("ts"), "forwarded_for", F.lit(None).cast("string").alias("real_ip"))
        log.coalesce(1).write.parquet(str(tmp_path / "parts" / str(i)))
    landing = tmp_path / "log"
    landing.mkdir()
    for i in range(len(files)):
        part = next((tmp_path / "parts" / str(i)).glob("part-*.parquet"))
        shutil.copy(part, landing / f"{i}.parquet")
        os.utime(landing / f"{i}.parquet", (start + i, start + i))
    got = {r.request_id: r.hits for r in run_rate_stream(spark, str(landing), str(tmp_path / "out"), "s", max_files_per_trigger=1).collect()}
    assert {k: got[k] for k in (1, 2, 3, 5, 7)} == {1: 1, 2: 1, 3: 1, 5: 2, 7: 3}


def test_rate_stream_counts_many_clients_in_few_groups(spark, tmp_path, monkeypatch):
    calls, count_hits = tmp_path / "calls", rate_streaming._count_hits
    calls.mkdir()

    def count_call(t, window_us):
        (calls / uuid.uuid4().hex).touch()
        return count_hits(t, window_us)

    monkeypatch.setattr(rate_streaming, "_count_hits", count_call)
    # Two thousand clients with three hits each within one bucket; some requests are there twice.
    hits = spark.range(6000).unionByName(spark.range(100)).select(
        F.col("id").alias("request_id"), F.timestamp_seconds(1_785_546_000 + F.floor(F.col("id") / 2000) * 40).alias("ts"),
        F.concat(F.lit("client-"), F.col("id") % 2000).alias("forwarded_for"), F.lit(None).cast("string").alias("real_ip"))
    hits.write.parquet(str(tmp_path / "log"))
    got = run_rate_stream(spark, str(tmp_path / "log"), str(tmp_path / "out"), "s")
    want = ratelimit.request_rate_audit(hits, "s")
    assert got.count() == 6000 and got.select(want.columns).exceptAll(want).count() == 0
    assert len(list(calls.iterdir())) <= rate_streaming.CLIENT_GROUPS
