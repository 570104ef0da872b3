"""Finding benchmark text in documents by a prefix-filtered set join.

Items are cut into windows of consecutive words.  A document that holds a window holds its rarest
word, so only that word (the window's necessary prefix in rarity order) is looked up among all
document words.  Each meeting fixes where the window would have to begin; it is dropped if the
window would not fit there, and otherwise compared word by word.  Everything is DataFrame and SQL
functions; which joins are broadcast is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import materialized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of these ASCII characters separate words; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, window, size): every run of ``length`` words of an item, joined by spaces and with
    A-Z lower-cased; an item of fewer words, but not none, is one window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"),
                         words_of(F.translate("text", UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    return (words.select("item_id", "words", size.alias("size"),
                         F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
            .select("item_id", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window"))
            .distinct())


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 13, percent: int = 5) -> DataFrame:
    """How much of every whole text of ``docs`` (doc_id, text) lies in windows of ``items`` (item_id, text).

    Per row: doc_id, row_text (hash of the text), n_words, n_hit (words inside any occurrence of a window), item_ids (sorted
    strings of the items met) and contaminated (n_hit is above 0 and at least ``percent`` % of n_words).
    Texts without words have no hits; items without words match nothing, an item without an id
    counts for n_hit only.  Rows that share a doc_id are judged by their own texts."""
    # Rows are told apart by id and text, so repeated and missing ids stay exact.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"),
                       F.xxhash64("text").alias("row_text"))
    windows = materialized(item_windows(items, length))

    # Rarity of the items' words over all documents.  Case folding here may join more words than
    # the exact comparison below; it only proposes places.
    folded = F.lower("word").alias("word")
    wanted = materialized(windows.select(F.explode(F.split("window", " ")).alias("word")).select(folded).distinct())
    seen = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(folded).join(wanted, "word")
            .groupBy("word").count())
    placed = windows.select("window", "size").distinct().select(
        "window", "size", F.posexplode(F.split("window", " ")).alias("at", "word")).withColumn("word", folded)
    rarest = (placed.join(seen, "word").groupBy("window", "size")
              .agg(F.min(F.struct("count", "word", "at")).alias("first"), F.count("*").alias("present"))
              .where(F.col("present") == F.col("size"))  # a word that no document has rules its windows out
              .select(F.col("first.word").alias("word"), F.col("first.at").alias("offset"), "size", "window"))
    anchors = materialized(rarest)

    words = docs.select("row_id", "row_text", words_of(F.col("text")).alias("words"))
    start = F.col("at") - F.col("offset")
    places = (words.select("row_id", "row_text", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
              .withColumn("word", folded).join(anchors, "word").where((start >= 0) & (start + F.col("size") <= F.col("n")))
              .groupBy("row_id", "row_text")
              .agg(F.collect_set(F.struct(start.alias("start"), "size", "window")).alias("places")))

    def verified(text_words: Column) -> Column:
        return F.filter("places", lambda p: F.array_join(F.slice(text_words, p["start"] + 1, p["size"]), " ") == p["window"])

    # The one-element array binds the words once for all places of a document.
    exact = F.transform(F.array(words_of(F.translate("text", UPPER, LOWER))), verified)[0]
    hits = materialized(docs.join(places, ["row_id", "row_text"]).select("row_id", "row_text", exact.alias("hits"))
                        .where(F.size("hits") > 0).dropDuplicates(["row_id", "row_text"]))
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    covered = F.aggregate(F.sort_array("hits"), nothing, lambda a, h: F.struct(
        (a["hit"] + F.greatest(F.lit(0), h["start"] + h["size"] - F.greatest(h["start"], a["upto"]))).alias("hit"),
        F.greatest(a["upto"], h["start"] + h["size"]).alias("upto")))["hit"]
    met = (hits.select("row_id", "row_text", F.explode(F.array_distinct(F.transform("hits", lambda h: h["window"])))
                       .alias("window"))
           .join(windows.select("item_id", "window"), "window").groupBy("row_id", "row_text")
           .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = hits.select("row_id", "row_text", covered.alias("n_hit")).join(met, ["row_id", "row_text"], "left")
    n_hit, n_words = F.coalesce("n_hit", F.lit(0)).cast("long"), F.col("n_words")
    return (docs.select("doc_id", "row_id", "row_text", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(found, ["row_id", "row_text"], "left")
            .select("doc_id", "row_text", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * 100 >= n_words * percent)).alias("contaminated")))
