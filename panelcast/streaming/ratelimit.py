"""The request rate limit on a stream, with per-client state evicted when idle.

Time is cut into buckets, and the last ``window`` of each bucket is copied into the next one,
so a client sending a large share of all traffic is spread over many tasks.  The clients of a
bucket are dealt to a fixed number of groups: most clients send only a few requests, and each
group costs much more than a row.  The state of a group's bucket holds the recent hits of its
active clients (time, request id, hits emitted so far).
Every micro-batch merges the new hits in event-time order and emits each new hit's
count; a hit that arrives late (within the lateness allowance) also re-emits the
corrected counts of the later hits it precedes, so the sink, which keeps the last
emission per request, ends equal to the batch replay.  Hits older than the
watermark minus the window can no longer change, so they leave the state, and a
bucket idle for longer than the window (in watermark time) is dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import config
from ..functions.text import client_key
from ..sources.tables import SCHEMAS

OUTPUT_SCHEMA = "request_id long, ts_us long, client_key string, hits long"
# Each binary holds 64-bit integers, one per hit: arrays would be converted number by number.
STATE_SCHEMA = "clients array<string>, client binary, t binary, rid binary, hits binary"
# Groups that the clients of each bucket are dealt to.  A checkpoint holds state by group, so it needs the same number.
CLIENT_GROUPS = 8


def _count_hits(t: np.ndarray, window_us: int) -> np.ndarray:
    """Hits in (t - window, t] up to each row, for rows sorted by (t, request_id)."""
    first = np.searchsorted(t, t - window_us, side="right")
    return np.arange(len(t)) - first + 1


def make_state_function(window_us: int, bucket_us: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _, bucket = key
        if state.hasTimedOut:
            state.remove()
            return
        wm = state.getCurrentWatermarkMs() * 1000
        rows = pd.concat([b[["client_key", "ts_us", "request_id"]] for b in batches], ignore_index=True)
        rows = rows.set_axis(["client", "t", "rid"], axis=1).assign(old=-1)
        rows = rows[rows["t"] >= wm - window_us] if wm > 0 else rows
        if state.exists:
            clients, *packed = state.get
            client, t, rid, hits = (np.frombuffer(x, dtype="int64") for x in packed)
            old = pd.DataFrame({"client": np.asarray(clients, dtype=object)[client], "t": t, "rid": rid, "old": hits})
            rows = pd.concat([old, rows], ignore_index=True)
        rows = rows.drop_duplicates(["client", "rid"])  # replayed rows come after those in the state
        codes, clients = pd.factorize(rows["client"])
        rows = rows.assign(code=codes).sort_values(["code", "t", "rid"], kind="mergesort")
        t, code = rows["t"].to_numpy(dtype="int64"), rows["code"].to_numpy(dtype="int64")
        # Clients are set one behind the other, more than a window apart, and so counted in one pass.
        hits = _count_hits(t - bucket * bucket_us + code * (bucket_us + 2 * window_us), window_us)
        # Hits copied from the bucket before are counted here but emitted there.
        changed = (hits != rows["old"].to_numpy()) & (t >= bucket * bucket_us)
        keep = t >= (wm - window_us) if wm > 0 else np.ones(len(t), bool)
        idle_at = int((t.max() + window_us) // 1000) + 1 if keep.any() else 0
        if idle_at > state.getCurrentWatermarkMs():
            code_kept, active = pd.factorize(code[keep])  # clients without recent hits leave the state
            kept = code_kept, t[keep], rows["rid"].to_numpy()[keep], hits[keep]
            state.update((clients[active].tolist(), *(x.astype("int64").tobytes() for x in kept)))
            state.setTimeoutTimestamp(idle_at)
        elif state.exists:  # a late hit reached a bucket that is idle already but not yet dropped
            state.remove()
        if changed.any():
            yield pd.DataFrame({"request_id": rows["rid"].to_numpy()[changed].astype("int64"), "ts_us": t[changed],
                                "client_key": clients[code[changed]], "hits": hits[changed]})
    return update


def rate_stream(log_stream: DataFrame, salt: str, window_s: int = config.RATE_WINDOW_SECONDS,
                lateness: str = "2 hours", bucket_s: int = 3600) -> DataFrame:
    """Streaming DataFrame of (request_id, ts_us, client_key, hits) emissions, last one wins."""
    if bucket_s < window_s:
        raise ValueError("bucket_s must be at least window_s")
    window_us, bucket_us = window_s * 1_000_000, bucket_s * 1_000_000
    # Ship the state function by value, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    s = log_stream.select("request_id", "ts", client_key("forwarded_for", "real_ip", salt).alias("client_key"),
                          F.unix_micros("ts").alias("ts_us"))
    own = F.floor(F.col("ts_us") / F.lit(bucket_us))
    tail = F.col("ts_us") > (own + 1) * F.lit(bucket_us) - F.lit(window_us)
    spread = s.withWatermark("ts", lateness).select(
        "*", F.explode(F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))).alias("bucket"))
    grouped = spread.withColumn("client_group", F.pmod(F.xxhash64("client_key"), F.lit(CLIENT_GROUPS)))
    return grouped.groupBy("client_group", "bucket").applyInPandasWithState(
        make_state_function(window_us, bucket_us), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.EventTimeTimeout)


def final_counts(emitted: DataFrame, max_hits: int = config.RATE_MAX_HITS) -> DataFrame:
    """The last emission per request (highest batch; a repeated write of a batch has equal rows) as request_id, ts, client_key, hits,
    allowed, remaining."""
    last = emitted.groupBy("request_id").agg(F.max_by(F.struct("ts_us", "client_key", "hits"), "batch_id").alias("e"))
    hits = F.col("e.hits")
    return last.select("request_id", F.timestamp_micros(F.col("e.ts_us")).alias("ts"),
                       F.col("e.client_key").alias("client_key"), hits.alias("hits"),
                       (hits <= max_hits).alias("allowed"),
                       F.greatest(F.lit(0), F.lit(max_hits) - hits).cast("bigint").alias("remaining"))


def run_rate_stream(spark: SparkSession, source_path: str, out_dir: str, salt: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the limiter over the files at ``source_path`` until they are consumed
    (``availableNow``), checkpointing under ``out_dir``; returns the final counts."""
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = rate_stream(reader.parquet(source_path), salt)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/emitted")

    q = (stream.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return final_counts(spark.read.parquet(f"{out_dir}/emitted"))
