"""Typed scans and writes of the base tables.

Base tables are read with an explicit schema, so a file written by an older
loader (missing a newer nullable column) reads with that column as null, and a
type drift fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _TS, _F = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                           T.TimestampType(), T.DoubleType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "artists": _schema(("id", _L), ("name", _S), ("mbid", _S), ("created_at", _TS),
                       ("last_error_code", _I), ("last_error_at", _TS)),
    "artist_snapshots": _schema(("id", _L), ("artist_id", _L), ("listeners", _L),
                                ("playcount", _L), ("snapshot_date", _D)),
    "weekly_charts": _schema(("id", _L), ("artist_id", _L), ("rank", _I), ("page", _I),
                             ("snapshot_date", _D)),
    "artist_similarities": _schema(("id", _L), ("artist_id", _L), ("similar_artist_id", _L),
                                   ("similar_name", _S), ("similar_mbid", _S),
                                   ("similarity_score", _F), ("fetched_at", _D)),
    "genres": _schema(("id", _L), ("genre", _S), ("fetched_at", _D)),
    "genre_artists": _schema(("id", _L), ("genre_id", _L), ("artist_id", _L),
                             ("rank_in_genre", _I), ("fetched_at", _D)),
    "countries": _schema(("id", _L), ("country", _S), ("fetched_at", _D)),
    "country_artists": _schema(("id", _L), ("country_id", _L), ("artist_id", _L),
                               ("rank_in_country", _I), ("fetched_at", _D)),
    "tags": _schema(("id", _L), ("artist_id", _L), ("tag", _S), ("tag_count", _I)),
    "api_responses": _schema(("seq", _L), ("method", _S), ("artist_id", _L), ("lookup", _S),
                             ("subject", _S), ("page", _I), ("attempt", _I),
                             ("http_status", _I), ("body", _S), ("fetched_at", _TS)),
    "api_requests": _schema(("request_id", _L), ("endpoint", _S), ("slug", _S), ("vs", _S),
                            ("q", _S), ("slice_type", _S), ("slice_key", _S),
                            ("result_limit", _S)),
    "request_log": _schema(("request_id", _L), ("ts", _TS), ("forwarded_for", _S),
                           ("real_ip", _S)),
}
SCHEMAS["next_responses"] = SCHEMAS["api_responses"]  # the landing that follows it


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` under ``base``: ``<base>/<table>.<fmt>`` if it exists, else ``<base>/<table>``."""
    candidate = f"{base.rstrip('/')}/{table}.{fmt}"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base.rstrip('/')}/{table}"


def stream_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Path for a file-stream source of ``table``: its folder of landed files, or, when the
    table is a single file, a glob matching just that file (a file source needs a folder
    or a glob)."""
    path = table_path(base, table, fmt)
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def scan_table(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one base table with its declared schema (Parquet, CSV with header, or JSON lines)."""
    schema = SCHEMAS[table]
    path = table_path(base, table, fmt)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


# Rows take up to so many times the size of their files in memory.
COMPRESSION_FACTOR = "20"
# Largest side of a join that is broadcast.
BROADCAST_AT_MOST = "1MB"


def spare_driver_memory(spark: SparkSession) -> None:
    """Keep large tables out of the driver, through which every broadcast goes, unless the session has settings of its own.

    Spark takes tables for as large as their files, so it would broadcast some that take many times its threshold in
    memory; the planner gets the size that they have there.  Its threshold is lowered as well: jobs that write many
    tables would have dozens of such copies in the driver until it collects its garbage.  The threshold for run time
    follows it.  Lowering that one alone is not enough, since it only counts for a side that comes straight from a
    shuffle, not for one with a window or an aggregate on top."""
    factor, planned, measured = ("spark.sql.sources.fileCompressionFactor", "spark.sql.autoBroadcastJoinThreshold",
                                 "spark.sql.adaptive.autoBroadcastJoinThreshold")
    if float(spark.conf.get(factor)) == 1:
        spark.conf.set(factor, COMPRESSION_FACTOR)
    if spark.conf.get(measured, None) is None and spark.conf.get(planned) in ("10MB", "10485760b"):
        spark.conf.set(planned, BROADCAST_AT_MOST)


class Tables:
    """Lazy, typed access to the base tables stored under one folder."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        spare_driver_memory(spark)
        self.spark, self.base, self.fmt = spark, base, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = scan_table(self.spark, self.base, table, self.fmt)
        return self._cache[table]


def stage_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging views of the base tables: surrogate ``id`` columns named for their table
    (artist_id, snapshot_id, chart_id, similarity_id, genre_id, genre_artist_id), the
    artist ``name`` as ``artist_name``, and the artists' error columns dropped."""
    out = {}
    if "artists" in raw:
        out["artists"] = raw["artists"].select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"),
                                               "mbid", "created_at")
    renames = {"artist_snapshots": "snapshot_id", "weekly_charts": "chart_id",
               "artist_similarities": "similarity_id", "genres": "genre_id", "genre_artists": "genre_artist_id"}
    for table, new_id in renames.items():
        if table in raw:
            df = raw[table]
            out[table] = df.select(F.col("id").alias(new_id), *[c for c in df.columns if c != "id"])
    return out


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring an older extract of ``table`` to the current schema: add missing nullable
    columns as nulls, cast to the declared types, and order columns as declared.
    Applying it twice changes nothing."""
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Intermediate stage tables written by this process, removable once results are written.
_STAGES: list[str] = []


def scratch_dir(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every executor
    can reach; intermediate tables written here survive the loss of an executor.
    Only a local-mode session without that setting gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="panelcast-")
        spark.sparkContext.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/panelcast-{label}-{uuid.uuid4().hex[:12]}"
    if label == "stage":
        _STAGES.append(path)
    return path


def remove_stages(spark: SparkSession) -> int:
    """Delete the intermediate stage tables this process wrote (call once the results that
    read them have been written or collected).  Returns how many folders were removed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGES:
        path = jvm.org.apache.hadoop.fs.Path(_STAGES.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the configured folder, else set one."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-ckpt-"))


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write one output table to ``path``, a new folder; an existing folder is never replaced.

    Sorting within files on the lookup key lets Parquet min/max statistics skip
    row groups for point lookups."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
