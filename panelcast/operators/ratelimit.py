"""Sliding-window request limiting replayed over a whole request log.

For each request: that client's hits in (t - window, t], counting this one and any
earlier ones in (ts, request_id) order, denied ones included.  A window
partitioned only by client would put a client sending a large share of all traffic
into one task; instead time is cut into buckets per client and the last ``window``
of each bucket is copied into the next one, so every range frame is complete inside
its (client, bucket) partition and partitions stay small whatever one client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.text import client_key

_US = 1_000_000


def request_rate_audit(log: DataFrame, salt: str, window_s: int = config.RATE_WINDOW_SECONDS,
                       max_hits: int = config.RATE_MAX_HITS, bucket_s: int = 600) -> DataFrame:
    """request_id, ts, client_key, hits, allowed, remaining for every distinct request."""
    if bucket_s < window_s:
        raise ValueError("bucket_s must be at least window_s")
    w_us, b_us = window_s * _US, bucket_s * _US
    base = log.select("request_id", "ts", client_key("forwarded_for", "real_ip", salt).alias("client_key"),
                      F.unix_micros("ts").alias("_t"))
    base = base.withColumn("_b", F.floor(F.col("_t") / F.lit(b_us)))
    tail = F.col("_t") > (F.col("_b") + 1) * F.lit(b_us) - F.lit(w_us)
    own = F.struct(F.col("_b").alias("bk"), F.lit(False).alias("carry"))
    nxt = F.struct((F.col("_b") + 1).alias("bk"), F.lit(True).alias("carry"))
    spread = base.select("*", F.explode(F.when(tail, F.array(own, nxt)).otherwise(F.array(own))).alias("_x")).select(
        "request_id", "ts", "client_key", "_t", F.col("_x.bk").alias("_bk"), F.col("_x.carry").alias("_carry"))
    # A stated number of partitions: a client's rows compress so well that they would be gathered into few, huge tasks.
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(tasks, "client_key", "_bk").dropDuplicates(["client_key", "_bk", "request_id", "_carry"])
    earlier = F.count(F.lit(1)).over(
        Window.partitionBy("client_key", "_bk").orderBy("_t").rangeBetween(-(w_us - 1), -1))
    same_instant = F.row_number().over(Window.partitionBy("client_key", "_bk", "_t").orderBy("request_id"))
    counted = spread.withColumn("_rn", same_instant).withColumn("_e", earlier).where(~F.col("_carry"))
    hits = (F.col("_e") + F.col("_rn")).cast("bigint")
    return counted.select("request_id", "ts", "client_key", hits.alias("hits"), (hits <= max_hits).alias("allowed"),
                          F.greatest(F.lit(0), F.lit(max_hits) - hits).cast("bigint").alias("remaining"))
