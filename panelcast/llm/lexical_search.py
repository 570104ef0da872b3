"""Ranked lexical search over whole texts without random access (NRA).

The index is a table of posting lists, one row per term and block of documents, plus one row per block
with the ids and lengths of its documents.  A search meets each block once per group of queries.  In a
block, the lists of the wanted terms are put in order of impact and read from the top, some entries
further in each round.  What has been read gives every document a lower bound of its score; the last
impact read of each list that has not named it yet gives the upper bound.  Reading goes on until no
outsider can reach the best k and every possible member, ties included, has equal bounds.  The best k of
all blocks are then ranked together.

Scores are integers.  With N documents that have terms, L terms in all, n terms in a document, df documents
holding a term and tf occurrences in this one, a term adds
``floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 12 m))``, where ``m = 75 + 25 n N div L``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import id_and_text, materialized, small_batches, utf8

BLOCK_WORDS = 1 << 20   # words of one index block; a longer document is a block of its own
QUERIES = 512           # queries that meet a block together
SALTS = 64              # tasks over which the lists of one term are spread
NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, which so comes last among equal scores
# Everything in ASCII but letters and digits separates terms; A-Z are lower-cased.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_INDEX = "block long, term binary, documents long, words long, places binary, counts binary"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_TERMS).split()


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId() << 32, 0
    ids, found = [], []

    def flush() -> Iterator[pa.RecordBatch]:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        codes, names = pd.factorize(np.array([t for words in found for t in words] + [b""], object)[:-1])
        # One entry per term and document, with its number of occurrences.
        key, times = np.unique(codes * np.int64(len(ids)) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
        places, times = (key % len(ids)).astype("<u4"), times.astype("<u4")
        ends = np.cumsum(np.bincount(key // len(ids), minlength=len(names)))
        lists = list(zip([0, *ends[:-1].tolist()], ends.tolist())) if len(names) else []
        head = [(sizes > 0).sum()], [sizes.sum()], [np.array(ids, "<i8").tobytes()], [sizes.astype("<i8").tobytes()]
        out = pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(lists) + 1, part + number)), pa.array([None, *names], pa.binary()),
             pa.array(head[0] + [b - a for a, b in lists], pa.int64()), pa.array(head[1] + [0] * len(lists), pa.int64()),
             pa.array(head[2] + [places[a:b].tobytes() for a, b in lists], pa.binary()),
             pa.array(head[3] + [times[a:b].tobytes() for a, b in lists], pa.binary())],
            ["block", "term", "documents", "words", "places", "counts"])
        return small_batches([out], 10_000)

    waiting = 0
    for batch in small_batches(batches, 64):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
            ids.append(NO_ID if doc_id is None else doc_id)
            found.append(terms(text))
            waiting += len(found[-1])
        if waiting >= BLOCK_WORDS:
            yield from flush()
            ids, found, waiting, number = [], [], 0, number + 1
    if ids:
        yield from flush()


def build_index(docs: DataFrame) -> DataFrame:
    """Index of every whole text of ``docs`` (doc_id, text), written to the shared folder.

    Per block and term: documents holding it, their places in the block and the occurrences in each.  The
    row without a term has the block's documents with terms, its words, and the ids and lengths of all its
    documents.  Null texts have no terms."""
    return materialized(id_and_text(docs).mapInArrow(_index_rows, _INDEX))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [terms(t) for t in utf8(batch.column("text"))]
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(at)), pa.array([t for r in rows for t in r], pa.binary())],
                                         ["item_id", "term"])


def best_in_block(lists: list[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the best ``k`` documents of a block for one query.

    ``lists`` has for each term its weight, the places of its documents and their impacts, highest first."""
    lower, depth = np.zeros(len(ids), np.int64), 128
    read = [0] * len(lists)
    while True:
        ahead = np.zeros(len(ids), np.int64)  # what lists that have not named a document may still add
        for i, (weight, places, impacts) in enumerate(lists):
            new = slice(read[i], depth)
            lower[places[new]] += weight * impacts[new]
            read[i] = min(depth, len(places))
            if read[i] < len(places):
                last = weight * impacts[read[i] - 1]
                ahead += last
                ahead[places[:read[i]]] -= last
        floor = max(1, np.partition(lower, len(ids) - k)[len(ids) - k]) if len(ids) > k else 1
        possible = np.flatnonzero(lower + ahead >= floor)
        if not ahead[possible].any():
            best = possible[np.lexsort((ids[possible], -lower[possible]))[:k]]
            return best, lower[best]
        depth *= 8


def _search(batches: Iterator[pa.RecordBatch], documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        for row in batch.to_pylist():
            ids, sizes = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["sizes"], "<i8")
            m = 75 + 25 * sizes * documents // words
            ordered = {}
            for p in row["postings"]:
                places, tf = np.frombuffer(p["places"], "<u4"), np.frombuffer(p["counts"], "<u4").astype(np.int64)
                impact = 10 ** 9 * tf // (1000 * tf + 12 * m[places])
                order = np.argsort(-impact, kind="stable")
                ordered[p["term"]] = places[order], impact[order]
            queries, numbers, scores = [], [], []
            for query in row["queries"]:
                lists = [(t["weight"], *ordered[t["term"]]) for t in query["terms"] if t["term"] in ordered]
                best, exact = best_in_block(lists, ids, k)
                queries += [query["item_id"]] * len(best)
                numbers.append(ids[best])
                scores.append(exact)
            found = np.concatenate([*numbers, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries, batch.schema.field("queries").type.value_type.field("item_id").type),
                 pa.array(found, mask=found == NO_ID), pa.array(np.concatenate([*scores, np.zeros(0, np.int64)]))],
                ["item_id", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``index`` with the highest scores above 0 for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores by ascending doc_id, missing ids last.
    Rows that share an item_id are one item with the terms of all its different texts.  Items without
    terms, or without matches, have no rows."""
    item_type = items.schema["item_id"].dataType.simpleString()
    heads, lists = index.where("term is null"), index.where("term is not null")
    total = heads.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = total.documents or 0, total.words or 1
    asked = materialized(items.select("item_id", "text").distinct().mapInArrow(_query_terms, f"item_id {item_type}, term binary")
                         .groupBy("item_id", "term").agg(F.count("*").alias("times")))

    # A common term has a list in every block; the copies of each wanted term spread them over many tasks.
    wanted = asked.select("term").distinct().withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lists.withColumn("salt", F.pmod(F.xxhash64("block"), F.lit(SALTS)).cast("int"))
    needed = materialized(salted.join(wanted, ["term", "salt"], "left_semi").drop("salt"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("documents") + 1)))
    weights = needed.groupBy("term").agg(rarity.alias("rarity"))
    weighed = asked.join(weights, "term").where("rarity > 0").groupBy("item_id").agg(
        F.collect_list(F.struct("term", (F.col("times") * F.col("rarity")).alias("weight"))).alias("terms"))

    # Each group of queries is sent once to each of the slots that the blocks are dealt to.
    slots = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = -(-max(1, asked.select("item_id").distinct().count()) // QUERIES)
    grouped = (weighed.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group"))
               .agg(F.collect_list(F.struct("item_id", "terms")).alias("queries"))
               .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    blocks = (needed.groupBy("block").agg(F.collect_list(F.struct("term", "places", "counts")).alias("postings"))
              .join(heads.select("block", F.col("places").alias("ids"), F.col("counts").alias("sizes")), "block")
              .withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")))
    found = blocks.join(grouped, "slot").select("ids", "sizes", "postings", "queries").mapInArrow(
        lambda it: _search(it, documents, words, k), f"item_id {item_type}, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
