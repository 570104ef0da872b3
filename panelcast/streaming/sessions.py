"""Visits of web clients, kept up to date as the request log lands.

Sessions merge like intervals: two groups of hits belong together exactly if the gap between them is short
enough.  So a run reduces its new hits to sessions of their own and merges those with the sessions stored so
far, in any order and however late they are.  Addresses are hashed before anything is written.

Everything lies in a state folder (see ``panelcast.plans.state``): every micro-batch adds its new hits in one
step, and the run ends with a new version of the sessions.  A step that was stopped is done again, a finished
one is kept, so a restart neither loses nor repeats a hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import client_key
from ..plans.state import TableState
from ..sources.tables import SCHEMAS, Tables

GAP_SECONDS = 1800
HITS, SESSIONS = "session_hits.new", "client_sessions"
HITS_SCHEMA = "request_id bigint, client_key string, ts timestamp"
SESSIONS_SCHEMA = "client_key string, session_start timestamp, session_end timestamp, hits bigint"


def merge_sessions(parts: DataFrame, gap_s: int = GAP_SECONDS, within: tuple[str, ...] = ()) -> DataFrame:
    """Join the parts of a session (client_key, session_start, session_end, hits) that lie at most ``gap_s``
    apart, for each client and value of ``within``."""
    keys = ["client_key", *within]
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = so_far.isNull() | (F.unix_micros("session_start") - F.unix_micros(so_far) > gap_s * 1_000_000)
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(w))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("hits").alias("hits")).select("client_key", "session_start", "session_end", "hits")


def hits_to_sessions(hits: DataFrame, gap_s: int = GAP_SECONDS) -> DataFrame:
    """Sessions of ``hits`` (client_key, ts), first within each hour and then over all hours, so that the
    hits of a busy client are spread over many tasks and only its sessions of each hour meet in one."""
    single = hits.groupBy("client_key", "ts").agg(F.count(F.lit(1)).alias("hits")).select(
        "client_key", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "hits",
        F.date_trunc("hour", "ts").alias("hour"))
    return merge_sessions(merge_sessions(single, gap_s, ("hour",)), gap_s)


def _land_batch(batch: DataFrame, batch_id: int, tables: Tables, state_dir: str, salt: str) -> None:
    """Keep the requests of a micro-batch that no earlier step holds, with hashed clients."""
    state = TableState(tables, state_dir, f"hits-{batch_id}")
    new = batch.where("request_id is not null and ts is not null").dropDuplicates(["request_id"]).select(
        "request_id", client_key("forwarded_for", "real_ip", salt).alias("client_key"), "ts")
    earlier = [path for step, path in state.versions(HITS).items() if step < state.step]
    if earlier:
        new = new.join(batch.sparkSession.read.schema(HITS_SCHEMA).parquet(*earlier).select("request_id"), "request_id", "left_anti")
    state.save(HITS, new, ["request_id"])


def run_session_stream(spark: SparkSession, source_path: str, state_dir: str, salt: str = "", gap_s: int = GAP_SECONDS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the log files at ``source_path`` that are new since the last run, and return all sessions:
    client_key, session_start, session_end, hits.

    A request counts once, however often it lands, and at its own time, however late.  Rows without
    request_id or time belong to no session.  Requests that a rate limit would deny count too."""
    tables = Tables(spark, source_path)
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream
             .foreachBatch(lambda batch, batch_id: _land_batch(batch, batch_id, tables, state_dir, salt))
             .option("checkpointLocation", f"{state_dir}_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    state = TableState(tables, state_dir)
    stored = state.versions(SESSIONS)
    last = max(stored, default="")
    old = spark.read.schema(SESSIONS_SCHEMA).parquet(stored[last]) if stored else spark.createDataFrame([], SESSIONS_SCHEMA)
    landed = {step: path for step, path in state.versions(HITS).items() if step > last}
    if not landed:
        return old
    new = hits_to_sessions(spark.read.schema(HITS_SCHEMA).parquet(*landed.values()), gap_s)
    step = TableState(tables, state_dir, f"sessions-after-{max(landed)}")
    return step.save(SESSIONS, merge_sessions(old.unionByName(new), gap_s), ["client_key", "session_start"])
