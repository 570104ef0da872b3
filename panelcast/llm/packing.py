"""Packing documents into training sequences of a fixed number of tokens.

Packing goes up a tree.  Each task encodes its documents and packs them by best fit, some millions of
tokens at a time: longest piece first, each into the fullest sequence that still holds it.  Nearly full
sequences are final.  The others become items themselves: sequences from many tasks are packed by best
fit in groups of bounded size, in rounds, until one group is left or merging no longer helps.  Only
numbers move in these rounds; token ids are written once, and only those of merged sequences are
shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import REMEMBERED
from .shared import id_and_text, materialized, small_batches

CHUNK_TOKENS = 1 << 22  # packed together in one task; at four bytes each this bounds the memory
GROUP = 100_000         # sequences packed together in one task of a later round
_encoders: dict = {}


# The published split pattern of the lower-casing word vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "a-z\u00df-\u00f6\u00f8-\u017f"


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, as the tokenizer gives them.

    A vocabulary of ``WORDS`` drops white space, so what lies between two spaces is encoded once and
    remembered.  New pieces in Latin script are cut on into runs of letters and of other characters, most
    of which are known from other pieces.  With any other vocabulary each text is encoded whole."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)  # right for words that need no normalisation
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        first = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        specials = [t["content"] for t in spec["added_tokens"]]
        self.by_piece = first.get("pattern") == {"Regex": WORDS} and not any(" " in s for s in specials)
        self.latin = re.compile(r"[\x00-\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]*")
        self.runs = re.compile(f"[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")
        # An apostrophe may begin a suffix that stays together, and special strings are recognised anywhere.
        self.joint = re.compile("|".join(map(re.escape, ["'", *specials])), re.IGNORECASE)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        cut, whole = {}, []
        for piece in pieces:
            if self.latin.fullmatch(piece) and not self.joint.search(piece):
                cut[piece] = self.runs.findall(piece.lower())
            else:
                whole.append(piece)
        new = set().union(*cut.values()).difference(self.words)
        simple = [w for w in new if w.isascii() and w.isalpha()]
        other = list(new.difference(simple))
        self.words.update(zip(simple, self._encode(simple, self.plain)))
        self.words.update(zip(other, self._encode(other)))
        self.pieces.update(zip(whole, self._encode(whole)))
        for piece, runs in cut.items():
            self.pieces[piece] = b"".join(map(self.words.__getitem__, runs))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._encode(texts)
        cut = [t.split(" ") for t in texts]
        pieces = set().union(*cut)
        if len(self.pieces) + len(self.words) > REMEMBERED:
            self.pieces, self.words = {}, {}
        self._learn(list(pieces.difference(self.pieces)))
        return [b"".join(map(self.pieces.__getitem__, c)) for c in cut]


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin (from 0) and offset in it of each item of 1 to ``capacity``: longest first, each into the
    fullest bin that still holds it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms is set if some bin has r tokens free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[item], offsets[item] = at, capacity - room
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packed_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int, spare: int):
    """Pieces of every document with their place in a sequence of this task."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = WordEncoder(tokenizer)
    encode, end = _encoders[tokenizer], np.array([end_id], "<u4").tobytes()
    first = TaskContext.get().partitionId() << 32  # sequences of different tasks get different numbers
    doc_ids, numbers, pieces = [], [], []

    def flush():
        nonlocal first, doc_ids, numbers, pieces
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        bins, offsets = best_fit(sizes, length)
        used = np.bincount(bins, sizes).astype(np.int64)
        out = pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(np.array(numbers, np.int64) * length),
             pa.array(sizes), pa.array(first + bins), pa.array(offsets), pa.array(used[bins]),
             pa.array(used[bins] < length - spare), pa.array(pieces, pa.binary())],
            ["doc_id", "piece", "start", "length", "sequence_id", "offset", "used", "open", "ids"])
        first, doc_ids, numbers, pieces = first + len(used), [], [], []
        return small_batches([out], 1024)

    waiting = 0
    for batch in small_batches(batches, 256):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for doc_id, data in zip(batch.column("doc_id").to_pylist(), encode(texts)):
            data += end
            for number, at in enumerate(range(0, len(data), 4 * length)):
                doc_ids.append(doc_id)
                numbers.append(number)
                pieces.append(data[at:at + 4 * length])
            waiting += len(data) // 4
            if waiting >= CHUNK_TOKENS:
                yield from flush()
                waiting = 0
    if pieces:
        yield from flush()


def merge_sequences(sequences: DataFrame, length: int, spare: int = 0, group: int = GROUP) -> DataFrame:
    """Merge part-filled ``sequences`` (sequence_id, used) into fuller ones.

    Returns (sequence_id, into, shift): the merged sequence, named after one of its members, and the
    tokens in it before this member.  Each round packs groups of about ``group`` sequences; what is still
    not nearly full goes on to the next.  Rounds end after one with a single group, or when they save
    less than a hundredth of the sequences, since more would not help."""
    placed = materialized(sequences.select("sequence_id", F.col("sequence_id").alias("into"), F.lit(0).cast("long").alias("shift"),
                                           F.col("used").cast("long")))
    left, last = placed.count(), False
    while left > 1 and not last:
        groups = -(-left // group)
        items = placed.where((F.col("into") == F.col("sequence_id")) & (F.col("used") < length - spare)).select("into", "used")

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("into")
            bins, offsets = best_fit(rows["used"].to_numpy(), length)
            lead = rows["into"].to_numpy()[np.unique(bins, return_index=True)[1]]
            return pd.DataFrame({"item": rows["into"], "target": lead[bins], "by": offsets,
                                 "total": np.bincount(bins, rows["used"]).astype("int64")[bins]})

        merged = materialized(items.groupBy(F.pmod(F.xxhash64("into", F.lit(left)), F.lit(groups))).applyInPandas(
            pack, "item long, target long, by long, total long"))
        placed = materialized(placed.join(merged, F.col("into") == F.col("item"), "left").select(
            "sequence_id", F.coalesce("target", "into").alias("into"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
            F.coalesce("total", "used").alias("used")))
        still = merged.where(F.col("total") < length - spare).select("target").distinct().count()
        left, last = still, groups == 1 or still > 0.99 * left
    return placed.select("sequence_id", "into", "shift")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, spare: int = 4) -> DataFrame:
    """Pack the token ids of every whole text of ``docs`` (doc_id, text), ``end_id`` appended to each,
    into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document before it), length,
    sequence_id, offset (its place there, without gaps) and ids (little-endian unsigned 32-bit integers).
    Only documents longer than ``length`` are cut.  Sequences with at most ``spare`` tokens free count as
    full.  A null or empty text is one piece with the end id; repeated rows are packed each; no rows give
    no rows."""
    pieces = materialized(id_and_text(docs).mapInArrow(
        lambda it: _packed_pieces(it, tokenizer, end_id, length, spare),
        "doc_id long, piece int, start long, length long, sequence_id long, offset long, used long, open boolean, ids binary"))
    columns = ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"]
    merged = merge_sequences(pieces.where("open and offset = 0").select("sequence_id", "used"), length, spare)
    moved = (pieces.where("open").join(merged, "sequence_id").withColumn("sequence_id", F.col("into"))
             .withColumn("offset", F.col("offset") + F.col("shift")))
    return pieces.where("not open").select(columns).union(moved.select(columns))
