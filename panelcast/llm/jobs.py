"""Corpus jobs: each applies one operator to whole tables under a folder and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import scratch_dir
from . import (chat, contamination, fill_in_middle, language, lexical_search, mixing, near_duplicates, packing, quality, sharding,
               token_counts, token_files, vector_search)

END_OF_DOCUMENT = 2
END_OF_PACKED = 1    # as END_OF_DOCUMENT, in the word vocabulary
SHARDS = [f"shard-{i:03d}" for i in range(256)]
LANGUAGE_SHARES = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
GOOD = 2  # grades: 0 toxic, 1 poor, 2 good


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def graded(labels: DataFrame) -> DataFrame:
    """Ratings as one grade: toxic documents lowest, then those of poor quality, then good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic").isNotNull(), F.when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)).alias("grade"))


def token_id_files(spark, tables_dir):
    """Write all documents as compressed token ids, and report from the files where each lies."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, byte_vocabulary(), END_OF_DOCUMENT)
    return token_files.read_token_digests(spark, path)


def near_duplicate_documents(spark, tables_dir):
    """Groups of documents that share 85 % or more of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), percent=85).drop("row_text")


def document_languages(spark, tables_dir):
    """Language of every document, learned from two thirds of them; held_out marks the others."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1
    models = language.train_language_models(docs.where(~held_out))
    return language.identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def similar_vectors(spark, tables_dir):
    """The five best inner-product matches of every fiftieth embedding among all others."""
    vectors = vector_search.integer_vectors(_table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def language_mixture(spark, tables_dir):
    """How often to use each document so that languages have the wanted shares of all words."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mixed_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES).drop("row_text")


def document_shards(spark, tables_dir):
    """The training shard of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, F.col("doc_id"), SHARDS)


def chat_transcripts(spark, tables_dir, more: DataFrame | None = None):
    """Every conversation as one training text, with digests of what can be read back from it.
    ``more`` adds conversations of the same columns."""
    rows = _table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    written = chat.format_trees(chat.thread_messages(rows.unionByName(more) if more is not None else rows))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (written.withColumn("turns", chat.parse_turns(F.col("formatted")))
            .withColumn("loss", chat.masked_text(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def document_quality(spark, tables_dir):
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, graded(_table(spark, tables_dir, "labels")))
    return quality.grade_documents(docs, model, GOOD)


def document_token_counts(spark, tables_dir):
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), byte_vocabulary(), limit=512)


def benchmark_contamination(spark, tables_dir):
    """How much of every document repeats thirteen-word windows of benchmark items."""
    found = contamination.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark, tables_dir):
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), word_vocabulary(), END_OF_PACKED, length=4096)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def fill_in_middle_texts(spark, tables_dir):
    """Half of all documents rearranged so that the middle comes last, with digests of the output and of
    the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_for_items(spark, tables_dir):
    """The twenty documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, _table(spark, tables_dir, "benchmark"), k=20)
