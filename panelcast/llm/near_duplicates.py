"""Near-duplicate groups of documents by word-shingle similarity.

Candidates come from circulant MinHash: one permutation scatters the shingle hashes over a ring
of 2^32 places, a second one, shifted by one place per coordinate, orders them, and each
coordinate of the signature is the smallest place reached.  Coordinates are banded; sets that
agree on a whole band share a bucket.  Every link is then confirmed on the full shingle sets.

Identical sets are one node from the start.  Before any two sets are compared, the shingles that no
other candidate has are counted: they bound what a set can share, which rules out links to sets
beyond a certain size, and often all of them.  In a bucket, every set left is compared with one leader only, the one
with the fewest shingles of its own (the original among its edited copies).  Sets that do not join it
choose another leader among themselves.  Sets still in different components may be linked past their
leader.  What two sets share is in the leader too or is new to it.  The first part is at most what the
less similar of them shares with the leader, so a link mostly needs new shingles in common: a join on
those finds the pairs of components that may have enough of them.  Such components are compared by one
representative each, and the triangle inequality of the Jaccard distance rules out most other members.
So a bucket of n near copies costs about n comparisons, not n squared, also where it holds several
versions of a page, and no pair that shares a bucket is skipped unproven.  With 40 bands of 6 coordinates a
pair of similarity 0.8 shares no bucket with probability 5e-6 (at 0.85: 6e-9), and groups usually
hold several links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import has_rows, id_and_text, matching_rows, materialized, small_batches, utf8
from .shingles import shingle_sets

BANDS, ROWS = 40, 6


def _scramble(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit integers (every step can be undone)."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(b)
    x ^= x >> np.uint32(16)
    return x


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per non-empty set and band, from ``bands * rows`` signature coordinates."""
    flat = np.concatenate(sets)
    ring = _scramble((flat ^ (flat >> np.uint64(32))).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    keys = np.zeros((len(sets), bands), np.uint64)
    for k in range(bands * rows):
        lowest = np.minimum.reduceat(_scramble(ring + np.uint32(k), 0x85EBCA6B, 0xC2B2AE35), starts)
        band = k // rows
        keys[:, band] = (keys[:, band] ^ lowest) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 1)
        keys[:, band] ^= keys[:, band] >> np.uint64(29)
    return keys.view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 128):
        sets = shingle_sets(utf8(batch.column("text")), width)
        full = [i for i, s in enumerate(sets) if len(s)]
        set_ids, bands = [None] * len(sets), [None] * len(sets)
        if full:
            for i, keys in zip(full, band_keys([sets[i] for i in full])):
                set_ids[i], bands[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), keys
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_text"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(set_ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "row_text", "n_shingles", "set_id", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 128):
        sets = [s for s in shingle_sets(utf8(batch.column("text")), width) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])


def _compared(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Exact Jaccard similarity, as shared / joined, of each pair (a, b) of set ids, and b's shingles that a lacks."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .select("a", "b", shared.alias("shared"),
                    (F.size("shingles_a") + F.size("shingles_b") - shared).alias("joined"),
                    F.array_except("shingles_b", "shingles_a").alias("new")))


def _linkable(full: DataFrame, percent: int) -> DataFrame:
    """(set_id, size, common, own) of the sets that can have a link at all; common counts the shingles
    that other candidates have too, own the rest."""
    held = full.select(F.xxhash64("set_id").alias("holder"), F.explode("shingles").alias("shingle"))
    own = (held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("holder").alias("holder")).where("n = 1")
           .groupBy("holder").agg(F.count("*").alias("own")))
    counted = (full.select("set_id", F.size("shingles").alias("size"), F.xxhash64("set_id").alias("holder"))
               .join(own, "holder", "left").fillna(0, ["own"]).withColumn("common", F.col("size") - F.col("own")))
    return counted.where(F.col("common") * 100 >= F.col("size") * percent).drop("holder")


def _led(members: DataFrame) -> DataFrame:
    """Members of buckets of two or more, with the leader of their bucket."""
    leaders = (members.groupBy("bucket").agg(F.min(F.struct("own", "set_id")).alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", F.col("first.set_id").alias("leader")))
    return members.join(leaders, "bucket")


def _leader_pairs(members: DataFrame) -> DataFrame:
    return _led(members).where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()


def _rooted(led: DataFrame, roots: DataFrame) -> DataFrame:
    """``led`` with the component of each member; a set without links is its own."""
    return (led.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def _strays(led: DataFrame, roots: DataFrame) -> DataFrame:
    """Members that are not in the component of their leader."""
    leads = roots.select(F.col("node").alias("leader"), F.col("root").alias("leader_root"))
    return (_rooted(led, roots).join(leads, "leader", "left")
            .where(F.col("root") != F.coalesce("leader_root", "leader")).drop("root", "leader_root"))


def _components_led(led: DataFrame) -> DataFrame:
    """Per leader and component: its representative, its number of members and bounds of what is known of them."""
    return led.groupBy("leader", "root").agg(
        F.min(F.struct("own", "set_id")).alias("first"), F.count_distinct("set_id").alias("members"), F.min("near").alias("low"),
        F.max("near").alias("high"), F.max("shared").alias("shared"), F.min("size").alias("size"), F.max("common").alias("common"))


def _rivals(led: DataFrame, parts: DataFrame, new: DataFrame, percent: int) -> DataFrame:
    """Pairs (root_a, root_b) of components under one leader that may hold a link between them.

    ``new`` has each member's shingles that its leader lacks.  A component counts once for a shingle or a
    bucket, however many members it has there."""
    facts = ["root", "low", "high", "shared", "size", "common"]
    slack = 1 - percent / 100 + 1e-9
    # A link needs wanted / (100 + percent) shared shingles; lacking is the part that must be new to the leader.
    wanted = (F.col("size_a") + F.col("size_b")) * percent
    lacking = wanted - F.least("shared_a", "shared_b") * (100 + percent)
    near = (F.col("low_a") - F.col("high_b") <= slack) & (F.col("low_b") - F.col("high_a") <= slack)
    possible = (F.col("root_a") < F.col("root_b")) & near & (F.least("common_a", "common_b") * (100 + percent) >= wanted)

    def meeting(held: DataFrame, key: str) -> DataFrame:
        contested = held.groupBy("leader", key).count().where("count > 1").drop("count")
        held = materialized(held.join(contested, ["leader", key]).join(parts, ["leader", "root"]))
        a, b = (held.select("leader", key, *[F.col(c).alias(f"{c}_{side}") for c in facts]) for side in "ab")
        return a.join(b, ["leader", key]).where(possible)

    shingles = led.select("leader", "set_id", "root").distinct().join(new, ["leader", "set_id"])
    by_new = (meeting(shingles.select("leader", "root", F.explode("new").alias("shingle")).distinct(), "shingle")
              .groupBy("leader", "root_a", "root_b", lacking.alias("lacking")).count()
              .where((F.col("lacking") > 0) & (F.col("count") * (100 + percent) >= F.col("lacking"))))
    by_bucket = meeting(led.select("leader", "root", "bucket").distinct(), "bucket").where(lacking <= 0)
    return by_new.select("leader", "root_a", "root_b").union(by_bucket.select("leader", "root_a", "root_b")).distinct()


def _links_between(rivals: DataFrame, led: DataFrame, parts: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join rival components.

    Their representatives are compared first, then every member with its own representative.  The triangle
    inequality leaves only those members to be compared that lie far enough from theirs."""
    slack = 1 - percent / 100 + 1e-9
    distance = 1 - F.col("shared") / F.col("joined")
    ends = [parts.select("leader", F.col("root").alias(f"root_{s}"), F.col("first.set_id").alias(s)) for s in "ab"]
    pairs = materialized(rivals.join(ends[0], ["leader", "root_a"]).join(ends[1], ["leader", "root_b"]))
    met = materialized(_compared(pairs.select("a", "b").distinct(), full).select("a", "b", distance.alias("apart")))
    apart = materialized(pairs.join(met.where(F.col("apart") > slack), ["a", "b"]))

    sides = apart.select("leader", F.col("root_a").alias("root")).union(apart.select("leader", "root_b")).distinct()
    members = (led.select("leader", "root", "set_id").distinct().join(sides, ["leader", "root"])
               .join(parts.where("members > 1").select("leader", "root", F.col("first.set_id").alias("first")), ["leader", "root"]))
    own = _compared(members.where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct(), full)
    away = materialized(members.join(own.select(F.col("a").alias("first"), F.col("b").alias("set_id"), distance.alias("away")),
                                     ["first", "set_id"]).select("leader", "root", "set_id", "away")
                        .union(parts.join(sides, ["leader", "root"]).select("leader", "root", "first.set_id", F.lit(0.0))))
    far = away.groupBy("leader", "root").agg(F.max("away").alias("far"))

    def side(name: str, other: str) -> DataFrame:
        """Members of one side that can be linked with the farthest member of the other."""
        reach = apart.join(far.withColumnRenamed("root", f"root_{other}"), ["leader", f"root_{other}"])
        return (reach.join(away.withColumnRenamed("root", f"root_{name}"), ["leader", f"root_{name}"])
                .where(F.col("apart") - F.col("away") - F.col("far") <= slack)
                .select("leader", "root_a", "root_b", "apart", F.col("set_id").alias(f"set_{name}"), F.col("away").alias(f"away_{name}")))

    rest = (side("a", "b").join(side("b", "a").drop("apart"), ["leader", "root_a", "root_b"])
            .where((F.col("away_a") + F.col("away_b") > 0) & (F.col("apart") - F.col("away_a") - F.col("away_b") <= slack)))
    compared = _compared(rest.select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct(), full)
    return met.where(F.col("apart") <= slack).select("a", "b").union(
        compared.where(F.col("shared") * 100 >= F.col("joined") * percent).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group ``docs`` (doc_id, text) linked by a shingle similarity of ``percent`` % or more.

    Returns per row doc_id, row_text (hash of the text), n_shingles (distinct), component_id (smallest
    doc_id reachable over links, its own included) and kept.  One row of each group is kept, the one
    with the smallest doc_id; a row without doc_id only where the whole group has none.  Rows that
    share doc_id and text share their figures.  A text that is null or has no words has no shingles,
    is linked with nothing and kept."""
    profiles = materialized(id_and_text(docs).withColumn("row_text", F.xxhash64("text")).mapInArrow(
        lambda it: _profiles(it, width), "doc_id long, row_text long, n_shingles long, set_id binary, bands array<long>"))
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_text")).alias("first")
    sets = profiles.where("set_id is not null").groupBy("set_id").agg(first_row, F.first("bands").alias("bands"))
    buckets = sets.select("set_id", F.explode("bands").alias("bucket"))
    shared_buckets = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialized(buckets.join(shared_buckets, "bucket"))

    # Full sets of the documents in any shared bucket, made anew from the text of one row each.
    sources = (profiles.join(members.select("set_id").distinct(), "set_id", "left_semi")
               .groupBy("set_id").agg(first_row).select("first.doc_id", "first.row_text"))
    full = materialized(matching_rows(id_and_text(docs), sources)
                        .mapInArrow(lambda it: _full_sets(it, width), "set_id binary, shingles array<long>")
                        .dropDuplicates(["set_id"]))
    members = materialized(members.join(_linkable(full, percent), "set_id"))

    to_leader = materialized(_compared(_leader_pairs(members), full))
    linked = F.col("shared") * 100 >= F.col("joined") * percent
    links = to_leader.where(linked).select("a", "b")
    roots = connected_components(links)

    # Members that did not join their leader's component gather around leaders of their own.
    near = to_leader.select(F.col("a").alias("leader"), F.col("b").alias("set_id"), "shared",
                            (F.col("shared") / F.col("joined")).alias("near"))
    first = materialized(_led(members).join(near, ["leader", "set_id"], "left").fillna(1.0, ["near"]))
    second = materialized(_compared(_leader_pairs(_strays(first, roots).drop("leader")), full).where(linked).select("a", "b"))
    if has_rows(second):
        links = links.union(second)
        roots = connected_components(links)

    new = to_leader.select(F.col("a").alias("leader"), F.col("b").alias("set_id"), "new")
    led = materialized(_rooted(first.where("near < 1"), roots))
    parts = materialized(_components_led(led))
    rivals = materialized(_rivals(led, parts, new, percent))
    if has_rows(rivals):
        last = materialized(_links_between(rivals, led, parts, full, percent))
        if has_rows(last):
            roots = connected_components(links.union(last))

    grouped = sets.select("set_id", "first").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("leads"))
    named = grouped.join(smallest, "root").select("set_id", "leads")
    leads = F.col("doc_id").eqNullSafe(F.col("leads.doc_id")) & (F.col("row_text") == F.col("leads.row_text"))
    return (profiles.drop("bands").join(named, "set_id", "left")
            .select("doc_id", "row_text", "n_shingles", F.coalesce("leads.doc_id", "doc_id").alias("component_id"),
                    (F.col("leads").isNull() | leads).alias("kept")))
