"""From raw documents to token files, in five stages.

Each stage takes all documents that its predecessor kept and returns documents of the same columns;
the last one returns where each document lies in the token files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import contamination, jobs, mixing, near_duplicates, quality, token_files
from panelcast.llm.shared import matching_rows, materialized
from panelcast.sources.tables import scratch_dir

# Wanted shares of all words.  They lift smaller languages a little; no document is used less than once.
SHARES = {"en": 0.52, "fr": 0.17, "de": 0.17, "es": 0.14}


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; toxic and poor ones go."""
    model = quality.train_quality(docs, jobs.graded(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return quality.accepted_documents(docs, model, jobs.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id if any has one, of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return matching_rows(docs, groups.where("not kept"), "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a considerable part of any benchmark."""
    found = contamination.benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return matching_rows(docs, found.where("contaminated"), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and as many of them again as the wanted shares need."""
    rates = mixing.mixed_rates(docs, docs.select("text", F.col("lang").alias("domain")), SHARES, least=1.0)
    again = materialized(rates.where("copies > 1").select("doc_id", "row_text", "copies").distinct())
    # Whole rows travel as one column, so that no column of theirs can clash with those of the rates.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(again.doc_id) & (F.xxhash64("row.text") == again.row_text)
    extra = rows.join(again, same).select("row", F.explode(F.sequence(F.lit(2), F.col("copies"))))
    return docs.unionByName(extra.select("row.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, and each one's place in them."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, path, jobs.byte_vocabulary(), jobs.END_OF_DOCUMENT)
    return token_files.read_token_digests(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark contamination", drop_contaminated),
    ("language mixture", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
