"""Exact ranks, tiles and quantiles that never gather a whole population in one task.

A window without ``partitionBy`` (or partitioned by a hot key such as a size band
holding most artists) moves all of its rows into one task.  These helpers instead:

* range-sort the rows over the whole cluster (Spark samples the sort key, so even a
  hot leading key is split across partitions when the full key is unique),
* record each row's sorted partition and position in that same stage, and write the
  result once as a table in the session's shared checkpoint folder (so every later
  pass sees the same numbering, even if an executor is lost),
* count rows per sorted partition (a table with one row per partition and group) and
  add each partition's running offset back with a join.

Ties are first collapsed to one row per distinct value with its count (a map-side
combined aggregate), so a value shared by a third of all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ensure_checkpoint_dir, scratch_dir
from .numeric import round_ratio

# Tasks over which ``salted_join`` spreads the rows of one key.
SALTS = 8
_FRAC_SCALE = 10_000
_POS_BITS = (1 << 33) - 1


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and cut its lineage: written as a Parquet table in the
    session's shared checkpoint folder and read back."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def repeated(df: DataFrame, number: str, times: int) -> DataFrame:
    """Every row of ``df`` once for each ``number`` from 0 to ``times`` - 1.

    The planner takes the result for as large as it is, or larger.  Rows repeated by ``explode`` count only once in
    its estimate, so it would send tables through the driver that are ``times`` too large for that."""
    return df.crossJoin(F.broadcast(df.sparkSession.range(times).select(F.col("id").cast("int").alias(number))))


def salted_join(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key), where a few keys may hold much of ``big``.

    The rows of a key are dealt over ``SALTS`` tasks by a hash of the whole row, so a rerun task
    deals them alike, and ``lookup`` is repeated for each; the planner still broadcasts it if small."""
    salt = F.pmod(F.xxhash64(*big.columns), F.lit(SALTS)).cast("int")
    spread = repeated(lookup, "_salt", SALTS)
    return big.withColumn("_salt", salt).join(spread, [*keys, "_salt"], how).drop("_salt")


def _sorted_index(df: DataFrame, keys: list[Column]) -> DataFrame:
    """``df`` range-sorted by ``keys`` with ``_pid`` (sorted partition) and ``_pos`` (position
    within it), computed in the sorting stage and materialised."""
    ordered = df.orderBy(*keys)
    indexed = ordered.select("*", F.spark_partition_id().alias("_pid"),
                             F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_BITS)).alias("_pos"))
    return checkpointed(indexed)


def _partition_offsets(indexed: DataFrame, partition_cols: Sequence[str], weight: str | None) -> DataFrame:
    """Rows (or weight) of each group in earlier sorted partitions, and in all: one row per (partition, group)."""
    agg = [F.min("_pos").alias("_first")]
    agg.append(F.sum(weight).alias("_n") if weight else F.count(F.lit(1)).alias("_n"))
    per = indexed.groupBy("_pid", *partition_cols).agg(*agg)
    w = Window.partitionBy(*partition_cols).orderBy("_pid") if partition_cols else Window.orderBy("_pid")
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.sum("_n").over(Window.partitionBy(*partition_cols))
    out = per.select("_pid", *partition_cols, "_first", before.alias("_before"), whole.alias("_whole"))
    # Without groups there is one row per sorted partition: always small.
    return F.broadcast(out) if not partition_cols else out


def global_row_number(df: DataFrame, order: Sequence[Column | str], partition_cols: Sequence[str] = (),
                      out: str = "row_number") -> DataFrame:
    """1-based ``row_number()`` within ``partition_cols`` by ``order``, which must be unique
    within a partition.  Exact, with no single-task window however large a group is."""
    pcols = list(partition_cols)
    keys = [F.col(c) for c in pcols] + [F.col(o) if isinstance(o, str) else o for o in order]
    indexed = _sorted_index(df, keys)
    offsets = _partition_offsets(indexed, pcols, None)
    joined = indexed.join(offsets, ["_pid", *pcols])
    rn = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(out, rn).drop("_pid", "_pos", "_first", "_before", "_whole")


def running_total(df: DataFrame, order_col: str, partition_cols: Sequence[str], weight: str,
                  out: str = "before", total: str = "total") -> DataFrame:
    """Sum of ``weight`` over rows of the same partition with a smaller ``order_col``
    (``order_col`` unique within a partition), and over all of its rows (``total``).
    Exact and balanced however large a group is."""
    pcols = list(partition_cols)
    indexed = _sorted_index(df, [F.col(c) for c in pcols] + [F.col(order_col)])
    offsets = _partition_offsets(indexed, pcols, weight)
    w = Window.partitionBy("_pid", *pcols).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = indexed.withColumn("_local", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    joined = local.join(offsets, ["_pid", *pcols])
    return joined.withColumn(out, F.col("_before") + F.col("_local")).withColumnRenamed("_whole", total).drop(
        "_pid", "_pos", "_first", "_before", "_local")


def value_counts_with_rank(df: DataFrame, value_col: str, partition_cols: Sequence[str] = (),
                           weight: str | None = None) -> DataFrame:
    """One row per (group, distinct non-null value): ``_count`` rows holding it,
    ``_less`` rows with a smaller value and ``_total`` rows in the group.  Each row of
    ``df`` stands for ``weight`` rows, if given."""
    pcols = list(partition_cols)
    counts = (df.where(F.col(value_col).isNotNull()).groupBy(*pcols, value_col)
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_count")))
    return running_total(counts, value_col, pcols, "_count", "_less", "_total")


def percent_rank(df: DataFrame, value_col: str, partition_cols: Sequence[str] = (),
                 out: str = "percent_rank", places: int = 4) -> DataFrame:
    """``percent_rank()`` of ``value_col`` within ``partition_cols``: (r - 1) / (n - 1) with r = 1 +
    rows with a strictly smaller value, ties sharing, 0 for a lone row; rounded half away
    from zero.  Rows with a null value get null."""
    pcols = list(partition_cols)
    df = checkpointed(df)  # read twice: for the counts and for the join back
    ranks = value_counts_with_rank(df, value_col, pcols)
    pr = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
        round_ratio(F.col("_less"), F.col("_total") - 1, places, scale=1).cast("double"))
    return salted_join(df, ranks.select(*pcols, value_col, pr.alias(out)), [*pcols, value_col])


def ntile_from_row_number(rn: Column, n: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based row number and the group size: the first
    ``n % tiles`` tiles hold one extra row."""
    q, r = F.floor(n / tiles), n % tiles
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rn - big - 1) / q) + 1).cast("int")


def _prob_fraction(p: float) -> tuple[int, int]:
    num = round(p * _FRAC_SCALE)
    if abs(num / _FRAC_SCALE - p) > 1e-12:
        raise ValueError(f"quantile {p} must have at most four decimals")
    return num, _FRAC_SCALE


def exact_quantiles(df: DataFrame, value_col: str, group_cols: Sequence[str], probs: Sequence[float],
                    names: Sequence[str], value_type: str = "decimal(31,16)", weight: str | None = None) -> DataFrame:
    """Interpolated quantiles (``percentile_cont``): for each prob q the value at 0-based
    position q * (n - 1) of the group's sorted non-null values, interpolated linearly.

    Values are first collapsed to distinct values with counts (summed from ``weight``, if given)
    and ranked.  Each then knows which positions it covers, so one aggregation finds the two
    values of every quantile and no group is ever held in one task.  Returns one row per group with
    ``n`` and one unrounded decimal column per name; a group without values has no row.
    """
    gcols = list(group_cols) or ["_all"]
    src = df if group_cols else df.withColumn("_all", F.lit(0))
    ranks = value_counts_with_rank(src, value_col, gcols, weight)

    def position(n: Column, num: int, den: int) -> tuple[Column, Column]:
        """Whole part and remainder (in ``den`` parts) of the 0-based position."""
        at = (n - 1) * F.lit(num)
        return F.floor(at / den), at % den

    def value_at(place: Column) -> Column:
        covered = (place >= F.col("_less")) & (place < F.col("_less") + F.col("_count"))
        return F.max(F.when(covered, F.col(value_col).cast(value_type)))

    ends, quantiles = [], []
    for i, (p, name) in enumerate(zip(probs, names)):
        num, den = _prob_fraction(p)
        low, rest = position(F.col("_total"), num, den)
        ends += [value_at(low).alias(f"_lo{i}"), value_at(F.when(rest == 0, low).otherwise(low + 1)).alias(f"_hi{i}")]
        # Four decimals hold every fraction exactly, and the product keeps all its digits; callers round once.
        part = (position(F.col("n"), num, den)[1].cast("decimal(20,0)") / F.lit(den)).cast("decimal(5,4)")
        quantiles.append((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * part).alias(name))
    found = ranks.groupBy(*gcols).agg(F.max("_total").alias("n"), *ends)
    return found.select(*group_cols, "n", *quantiles)


def sorted_array_quantile(arr: Column, n: Column, num: int, den: int = 100) -> Column:
    """Interpolated quantile (num/den) of a sorted array of n decimals, rounded half away from
    zero to 2 places.  For groups of bounded size (such as an artist's top-k neighbours)."""
    pos = (n - 1) * num
    lo = F.floor(pos / den)
    frac = (pos % den).cast("decimal(20,0)") / F.lit(den)
    lo_v = F.element_at(arr, (lo + 1).cast("int"))
    hi_v = F.element_at(arr, F.least(lo + 2, n).cast("int"))
    return F.when(n > 0, F.round(lo_v + (hi_v - lo_v) * frac, 2).cast("double"))
