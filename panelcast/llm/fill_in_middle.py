"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, and the parts are put in another order
around marks, so that a model learns to write the middle last.  Cuts fall only on unit boundaries.
The boundaries of a text form a set of offsets in chunks of 65,536, each held in the smallest of
three containers (array, bitmap or runs) with the number of offsets before it.  The end of the n-th
unit is found by a search for its container and a selection inside it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import id_and_text, small_batches, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
_CHUNK_BITS = 16
_LINE = 1024  # bits of a bitmap that share one running count
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class _Array:
    """Few offsets: the offsets themselves."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class _Bitmap:
    """Many scattered offsets: one bit for each place, counted by lines."""

    def __init__(self, low: np.ndarray):
        self.bits = np.zeros(1 << _CHUNK_BITS, bool)
        self.bits[low] = True
        self.before = np.r_[0, np.cumsum(self.bits.reshape(-1, _LINE).sum(1))]
        self.bits = np.packbits(self.bits)

    def select(self, rank: int) -> int:
        line = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.bits[line * _LINE // 8:(line + 1) * _LINE // 8])
        return line * _LINE + int(np.flatnonzero(bits)[rank - self.before[line]])


class _Runs:
    """Offsets in unbroken runs: where each starts, and how many offsets lie before it."""

    def __init__(self, low: np.ndarray, first: np.ndarray):
        self.starts, self.before = low[first], first

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run] + rank - self.before[run])


class BoundarySet:
    """A set of offsets, given in ascending order, with selection by rank (from 0)."""

    def __init__(self, offsets: np.ndarray):
        self.chunks, self.before, self.containers, self.size = [], [], [], len(offsets)
        chunk = offsets >> _CHUNK_BITS
        bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(offsets)] if len(offsets) else []
        for start, end in zip(bounds, bounds[1:]):
            low = offsets[start:end] & ((1 << _CHUNK_BITS) - 1)
            first = np.flatnonzero(np.r_[True, np.diff(low) != 1])
            bytes_needed = [(2 * len(low), lambda: _Array(low)), ((1 << _CHUNK_BITS) // 8, lambda: _Bitmap(low)),
                            (4 * len(first), lambda: _Runs(low, first))]
            self.chunks.append(int(chunk[start]))
            self.before.append(start)
            self.containers.append(min(bytes_needed, key=lambda c: c[0])[1]())

    def select(self, rank: int) -> int:
        at = bisect_right(self.before, rank) - 1
        return (self.chunks[at] << _CHUNK_BITS) + self.containers[at].select(rank - self.before[at])


def unit_ends(text: bytes, units: str = "words") -> np.ndarray:
    """Byte offsets at which the units of a UTF-8 text end.

    ``words``: a word with the ASCII white space before it; white space at the end of the text is a
    unit of its own.  ``characters``: each code point."""
    raw = np.frombuffer(text, np.uint8)
    if units == "characters":
        starts = np.flatnonzero((raw & 0xC0) != 0x80)
        return np.append(starts[1:], len(raw)) if len(raw) else starts
    space = _SPACE[raw]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1 if len(raw) else np.zeros(0, np.int64)
    return np.append(ends, len(raw)) if len(raw) and space[-1] else ends


def _arranged(text: bytes, units: str, h: list[int], rate: int, suffix_first: int) -> tuple:
    """(number of units, form, characters in prefix and middle, output) of one text."""
    bounds = BoundarySet(unit_ends(text, units))
    n = bounds.size
    if not text or h[2] % 100 >= rate or any(m in text for m in _MARKS):
        return n, "plain", None, None, text
    cuts = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b = (bounds.select(c - 1) if c else 0 for c in cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = _MARKS
    if h[3] % 100 < suffix_first:
        form, out = "spm", s + suffix + p + prefix + m + middle
    else:
        form, out = "psm", p + prefix + s + suffix + m + middle
    return n, form, len(prefix.decode()), len(middle.decode()), out


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, units: str = "words") -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as (doc_id, n, form, prefix_chars, middle_chars, output).

    n counts the units of the text.  ``rate`` % of the texts are rearranged, ``suffix_first`` % of those
    as spm (suffix, prefix, middle), the others as psm.  A text that is empty or holds a mark stays
    plain, with null lengths.  Cuts and form follow from ``seed`` and doc_id alone, so a rerun and a
    repeated row give the same.  A null text counts as empty, a null doc_id as empty digits."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [_arranged(text, units, h, rate, suffix_first)
                    for text, h in zip(utf8(batch.column("text")), batch.column("draws").to_pylist())]
            n, form, prefix, middle, out = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return id_and_text(docs).withColumn("draws", draws).mapInArrow(
        arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    middle = F.substring_index(output, MIDDLE, -1)
    outer = F.substring_index(output, MIDDLE, 1)  # both other parts, each after its mark

    def part(mark: str) -> Column:
        return F.substring_index(F.substring_index(outer, mark, -1), SUFFIX if mark == PREFIX else PREFIX, 1)

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), middle, part(SUFFIX)))
