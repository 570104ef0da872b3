"""Exact token counts of a byte-level BPE vocabulary, computed with array operations.

Texts are cut into words by the tokenizer's own pattern.  Words not seen before are laid out as
one ragged array of byte symbols; in each round every word merges its lowest-ranked adjacent
pair, all words at once, until none has a pair left to merge.  The surviving symbols are its
tokens.  Counts of words are remembered, as most words recur.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import PieceCache
from .shared import id_and_text, small_batches

# The published split pattern of this family of tokenizers.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
_counters: dict = {}


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it is
    printable in Latin-1, else the next free one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer in ``path`` would, without special tokens
    around them; special strings inside a text count as one token each, its default."""

    def __init__(self, path: str):
        import regex
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kind = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without normalisation are supported")
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.symbols = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self.words = regex.compile(WORDS)
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.known: dict[str, int] = {}
        self.cache = PieceCache(self._count, specials)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Tokens left of each non-empty word once no merge applies."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out = sizes.copy()
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        # rank[i] belongs to the pair (i, i + 1); the last symbol of a word has none.
        rank = np.full(len(symbols), NO_RANK, np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            best = np.minimum.reduceat(rank, starts)
            out[owner[starts]] = lengths
            live = np.repeat(best != NO_RANK, lengths)
            hits = np.flatnonzero(live & (rank == np.repeat(best, lengths)))
            # In a run like "aaa" neighbouring pairs overlap: take every other one from the left.
            fresh = np.r_[True, np.diff(hits) != 1] if len(hits) else np.zeros(0, bool)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            live[hits + 1] = False
            # The pairs on both sides of a merged symbol are new.
            place = np.cumsum(live) - 1
            rank[hits] = rank[hits + 1]  # keeps "no pair" where the merged symbol ends its word
            symbols, owner, rank, at = symbols[live], owner[live], rank[live], place[hits]
            at = np.unique(np.r_[at, at[at > 0] - 1])
            at = at[at + 1 < len(symbols)]
            joined = owner[at] == owner[at + 1]
            rank[at] = NO_RANK
            at = at[joined]
            rank[at] = self._rank(symbols[at], symbols[at + 1])
        return out

    def _count(self, texts: list[str]) -> list[int]:
        split = [self.words.findall(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new]).tolist()))
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > 400_000:
            self.known = {}
        return counts

    def __call__(self, texts: list[str]) -> list[int]:
        out = []
        for text, parts in zip(texts, self.cache.values(texts)):
            if parts is None:
                between = self.specials.split(text)
                parts = [len(between) - 1, *self._count(between)]
            out.append(sum(parts))
        return out


def token_counts(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Bytes and tokens of every whole text of ``docs`` (doc_id, text), and whether the tokens
    exceed ``limit``.  A null text counts as empty.  One row out per row in, whatever its id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters[vocabulary] = TokenCounter(vocabulary)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(_counters[vocabulary](texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
