"""Client sessions against a plain replay; late and repeated rows correct what is stored."""

import datetime as dt
import os
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.functions.text import client_key
from panelcast.sources.tables import SCHEMAS, Tables
from panelcast.streaming.sessions import run_session_stream

START = dt.datetime(2026, 8, 1, 10, 45)


def replay(log, minutes=30):
    """Sessions of a log, hit by hit in order of time."""
    clients, out = defaultdict(list), []
    for client, ts in log.where("request_id is not null and ts is not null").dropDuplicates(["request_id"]).select(
            client_key("forwarded_for", "real_ip", ""), "ts").collect():
        clients[client].append(ts)
    for client, hits in clients.items():
        last = None
        for ts in sorted(hits):
            if last is None or ts - last > dt.timedelta(minutes=minutes):
                out.append([client, ts, ts, 0])
            out[-1][2:] = [ts, out[-1][3] + 1]
            last = ts
    return sorted(map(tuple, out))


def found(sessions):
    return sorted(map(tuple, sessions.collect()))


def test_sessions_of_the_whole_log(spark, sf001):
    log = Tables(spark, sf001).request_log
    got = found(jobs.client_sessions(spark, sf001))
    assert got == replay(log) and sum(r[3] for r in got) == log.select("request_id").distinct().count()


def test_late_rows_extend_and_join_stored_sessions(spark, tmp_path):
    # Made-up hits by minute: 0, 30 and 61 give two sessions, until one at 45 joins them and -20 moves the start.
    landing, state = tmp_path / "log", str(tmp_path / "state")
    landing.mkdir()
    files = [[(1, 0), (2, 30), (3, 61), (None, 5), (9, None)], [(3, 61), (4, 300)], [(5, 45), (1, 0)], [(6, -20), (7, 331)]]
    want = [[(0, 30, 2), (61, 61, 1)], [(0, 30, 2), (61, 61, 1), (300, 300, 1)], [(0, 61, 4), (300, 300, 1)],
            [(-20, 61, 5), (300, 300, 1), (331, 331, 1)]]
    at = lambda minute: START + dt.timedelta(minutes=minute)
    for i, rows in enumerate(files):
        log = spark.createDataFrame([(r, None if m is None else at(m), " 10.0.0.1 , 10.0.0.9", None) for r, m in rows], SCHEMAS["request_log"])
        log.coalesce(1).write.parquet(str(tmp_path / "parts" / str(i)))
        shutil.copy(next((tmp_path / "parts" / str(i)).glob("part-*.parquet")), landing / f"{i}.parquet")
        for _ in range(2):  # a run without new files changes nothing
            got = found(run_session_stream(spark, str(landing), state))
            assert [r[1:] for r in got] == [(at(a), at(b), n) for a, b, n in want[i]]
    # All files at once, one by one, or in another order: the same sessions.
    for i in range(len(files)):
        os.utime(landing / f"{i}.parquet", (1000 - i, 1000 - i))
    assert found(run_session_stream(spark, str(landing), str(tmp_path / "other"), max_files_per_trigger=1)) == got
    assert got == replay(spark.read.schema(SCHEMAS["request_log"]).parquet(str(landing)))
