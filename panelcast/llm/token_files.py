"""Token-id files: every document's ids, compressed one by one with a shared dictionary.

A corpus is a folder with

* ``dictionary``: one row holding the dictionary bytes and their hash;
* ``blocks``: Parquet rows of about a megabyte, in ascending doc_id order.  ``frames`` is the
  concatenation of one zstandard frame per document; ``doc_ids``, ``offsets`` and ``n_tokens``
  index it, so one short document is read by decompressing its own frame only;
* ``parts``: the number of tokens before each part of the corpus.

Ids are stored as little-endian unsigned integers of ``id_bytes`` bytes.  The dictionary makes
short documents compress well on their own; it is trained on serialized id arrays of a bounded
set of short documents and changes only the size, never the content.  Spark's own writer makes
the files, so a lost executor or a repeated task leaves no partial or double output.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import PieceCache
from .shared import id_and_text, small_batches

BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, block int, first_doc_id long, tokens_before long, id_bytes int, dictionary string, "
          "doc_ids array<long>, offsets array<int>, n_tokens array<int>, frames binary")
_encoders: dict = {}


class TextEncoder:
    """Encodes whole texts with a tokenizer file, remembering the ids of recurring pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = PieceCache(self._encode, specials)

    def _encode(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        return [array(code, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text, as the tokenizer gives them for the whole text."""
        return [self._encode([text])[0] if parts is None else b"".join(parts)
                for text, parts in zip(texts, self.cache.values(texts))]


def _encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = 1000, sample_chars: int = 20_000,
                     dictionary_bytes: int = 1 << 16) -> bytes:
    """A dictionary from the ids of ``sample_docs`` whole documents of up to ``sample_chars``
    characters (longer ones compress well without), picked by a hash of their id.  Too little
    text gives an empty dictionary, which means plain frames.

    One task trains it: a tokenizer loaded by the driver would stay in its memory as long as the session."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    sample = (id_and_text(docs).join(F.broadcast(picked), "doc_id", "left_semi")
              .where(F.length("text").between(1, sample_chars)).select("text").limit(sample_docs))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        samples = _encoder(tokenizer)([t for batch in batches for t in batch.column("text").to_pylist()])
        try:
            trained = zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["dictionary"])

    row = sample.repartition(1).mapInArrow(train, "dictionary binary").first()
    return bytes(row.dictionary) if row else b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, level: int = 1) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), ``end_id`` appended to each.

    A null or empty text holds only the end id.  Rows with the same doc_id are all written,
    next to each other; rows without a doc_id come first.  No rows give an empty corpus."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        encode = _encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        part, block, total = TaskContext.get().partitionId(), 0, 0
        ids, offsets, counts, frames = [], [], [], bytearray()

        def flush():
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_doc_id": ids[0], "tokens_before": total,
                "id_bytes": encode.dtype.itemsize, "dictionary": digest, "doc_ids": ids, "offsets": offsets,
                "n_tokens": counts, "frames": bytes(frames)}], schema=arrow_schema)

        for batch in small_batches(batches, 256):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids.append(doc_id)
                offsets.append(len(frames))
                counts.append(len(data) // encode.dtype.itemsize + 1)
                frames += packer.compress(data + end)
                if len(frames) >= BLOCK_BYTES:
                    yield flush()
                    block, total = block + 1, total + sum(counts)
                    ids, offsets, counts, frames = [], [], [], bytearray()
        if ids:
            yield flush()

    arrow_schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()), ("tokens_before", pa.int64()),
        ("id_bytes", pa.int32()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int32())), ("n_tokens", pa.list_(pa.int32())), ("frames", pa.binary())])
    in_order = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(write_blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, data binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")
    # One row per written part, so this running total is over a short table.
    parts = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part")
             .agg(F.max(F.col("tokens_before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))
                  .alias("tokens")))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts.select("part", "tokens", before.alias("start")).write.parquet(f"{path}/parts")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.data).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary in {path} is damaged")
    return row.sha256, bytes(row.data)


def _unpacked(batches: Iterator[pa.RecordBatch], digest: str, dictionary: bytes):
    """(doc_id, position of its first token, ids) of every document of the given blocks."""
    import zstandard
    unpacker = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for batch in batches:
        for row in batch.to_pylist():
            if row["dictionary"] != digest:
                raise ValueError("a block was written with another dictionary")
            start, data = row["start"] + row["tokens_before"], memoryview(row["frames"])
            bounds = [*row["offsets"], len(data)]
            for i, doc_id in enumerate(row["doc_ids"]):
                raw = unpacker.decompress(data[bounds[i]:bounds[i + 1]])
                yield doc_id, start, np.frombuffer(raw, f"<u{row['id_bytes']}")
                start += row["n_tokens"][i]


def _located(spark: SparkSession, path: str) -> DataFrame:
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.join(spark.read.parquet(f"{path}/parts").select("part", "start"), "part")


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document its place in the corpus, its length in tokens and a checksum of its ids as
    little-endian unsigned 32-bit integers, all taken from the files."""
    digest, dictionary = _dictionary(spark, path)

    def digests(batches):
        rows = [(d, s, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                for d, s, ids in _unpacked(batches, digest, dictionary)]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _located(spark, path).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (several if its id was repeated): the index finds its frame, and
    only that frame is decompressed."""
    import zstandard
    _, dictionary = _dictionary(spark, path)
    found = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
             .where(F.coalesce(F.col("first_doc_id") <= doc_id, F.lit(True)) & F.array_contains("doc_ids", doc_id))
             .withColumn("size", F.length("frames"))
             .select("id_bytes", "frames", F.explode(F.arrays_zip(
                 "doc_ids", "offsets", F.concat(F.expr("slice(offsets, 2, size(offsets))"), F.array("size"))
                 .alias("ends"))).alias("d"))
             .where(F.col("d.doc_ids") == doc_id)
             .select("id_bytes", F.expr("substring(frames, d.offsets + 1, d.ends - d.offsets)").alias("frame")))
    unpacker = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    return [np.frombuffer(unpacker.decompress(bytes(r.frame)), f"<u{r.id_bytes}").tolist() for r in found.collect()]
