"""Language identification by interpolated Kneser-Ney character models.

One model per language predicts each character from the three before it.  Letters are
lower-cased, everything else is one separator.  A letter is its 16-bit code point, so an n-gram of up to
four is one 64-bit key, and its context and shorter forms are plain shifts and masks.  (Letters beyond
16 bits, of historic scripts and rare ideographs, share 6,400 private code points.)  Spark counts the
n-grams of a bounded number of texts per language, which also bounds the finished models: sorted arrays
of these keys with their values.  A text gets the language whose model needs the fewest nats per
character.  It is marked as rejected if that exceeds what the language's own held-back training texts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import materialized, small_batches

ORDER, BITS = 4, 16
PER_LANGUAGE = 25_000  # texts that one language is learned from
_letters: list[np.ndarray] = []


def _folded() -> np.ndarray:
    """Code point -> 16-bit symbol; 0 separates words."""
    if not _letters:
        table = np.zeros(0x110000, np.int64)
        points = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.int64)
        table[points] = np.where(points < 1 << BITS, points, 0xE000 + points % 0x1900)
        _letters.append(table)
    return _letters[0]


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Four-character n-grams ending at each character of each text, one after another, and how
    many each text has.  A text without letters has none."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer("".join(" " + t for t in lowered).encode("utf-32-le", "replace"), np.uint32)
    symbols = _folded()[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    first = np.r_[True, owner[1:] != owner[:-1]] if len(owner) else np.zeros(0, bool)
    keep = (symbols > 0) | np.r_[True, symbols[:-1] > 0] | first if len(owner) else first
    symbols, owner = symbols[keep], owner[keep]
    grams = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(symbols)
        earlier[back:] = np.where(owner[back:] == owner[:-back], symbols[:-back], 0)
        grams |= earlier << (BITS * back)
    lettered = np.bincount(owner, symbols > 0, len(texts)) > 0
    inside = lettered[owner] if len(owner) else first
    return grams[inside], np.bincount(owner[inside], minlength=len(texts))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and n-gram of each slice of texts."""
    for batch in small_batches(batches, 2048):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array([t or "" for t in batch.column("text").to_pylist()], object)
        for lang in set(langs):
            grams, _ = character_grams(list(texts[langs == lang]))
            codes, found = pd.factorize(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()),
                 pa.array(np.bincount(codes, minlength=len(found)), pa.int64())], ["lang", "gram", "n"])


class LanguageModels:
    """Models of all learned languages as sorted arrays: discounted shares of n-grams, and the
    weight that each context leaves to shorter ones."""

    def __init__(self, rows: pd.DataFrame, limits: dict[str, float] | None = None):
        self.languages = sorted(rows["lang"].unique())
        self.limits = limits or {}
        self.alphabet = max(1, rows.loc[(rows["n"] == 1) & ~rows["context"], "gram"].nunique()) + 1
        self.arrays = {}
        for key, part in rows.groupby(["lang", "n", "context"]):
            part = part.sort_values("gram")
            self.arrays[key] = part["gram"].to_numpy(np.int64), part["value"].to_numpy(np.float64)

    def _look_up(self, key: tuple, grams: np.ndarray, default: float) -> np.ndarray:
        known, values = self.arrays.get(key, (np.zeros(0, np.int64), np.zeros(0)))
        if not len(known):
            return np.full(len(grams), default)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        return np.where(known[at] == grams, values[at], default)

    def nats(self, grams: np.ndarray) -> np.ndarray:
        """Cost of the last character of each n-gram, per language."""
        out = np.zeros((len(self.languages), len(grams)))
        for i, lang in enumerate(self.languages):
            p = np.full(len(grams), 1 / self.alphabet)
            for n in range(1, ORDER + 1):
                gram = grams & ((1 << BITS * n) - 1) if n < ORDER else grams
                before = (gram.view(np.uint64) >> np.uint64(BITS)).view(np.int64)
                p = self._look_up((lang, n, False), gram, 0.0) + p * self._look_up((lang, n, True), before, 1.0)
            out[i] = -np.log(np.clip(p, 1e-12, 1))
        return out

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """Nats per character, languages by texts; NaN for a text without letters."""
        grams, sizes = character_grams(texts)
        codes, found = pd.factorize(grams)
        cost = self.nats(np.asarray(found))
        owner = np.repeat(np.arange(len(texts)), sizes)
        with np.errstate(invalid="ignore"):
            return np.array([np.bincount(owner, c[codes], len(texts)) for c in cost]).reshape(-1, len(texts)) / sizes


def _model_rows(counts: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney values from n-gram counts (lang, gram, n), as
    (lang, n, context, gram, value).  The longest n-grams use their counts, shorter ones the
    number of different characters seen before them."""
    parts, level = [], counts.select("lang", "gram", F.col("n").alias("c"))
    for n in range(ORDER, 0, -1):
        level = materialized(level)
        context = F.shiftrightunsigned("gram", BITS)
        # The usual absolute discount, from the number of n-grams seen once and twice.
        once, twice = F.count(F.when(F.col("c") == 1, 1)), F.count(F.when(F.col("c") == 2, 1))
        discount = level.groupBy("lang").agg(F.least(F.lit(0.95), F.greatest(
            F.lit(0.1), F.coalesce(F.try_divide(once, once + 2 * twice), F.lit(0.5)))).alias("d"))
        totals = level.groupBy("lang", context.alias("before")).agg(F.sum("c").alias("total"), F.count("*").alias("kinds"))
        shares = (level.withColumn("before", context).join(totals, ["lang", "before"]).join(discount, "lang")
                  .select("lang", F.lit(n).alias("n"), F.lit(False).alias("context"), "gram",
                          (F.greatest(F.col("c") - F.col("d"), F.lit(0.0)) / F.col("total")).alias("value")))
        weights = totals.join(discount, "lang").select(
            "lang", F.lit(n).alias("n"), F.lit(True).alias("context"), F.col("before").alias("gram"),
            (F.col("d") * F.col("kinds") / F.col("total")).alias("value"))
        parts += [shares, weights]
        level = level.groupBy("lang", F.col("gram").bitwiseAND((1 << BITS * (n - 1)) - 1).alias("gram")).agg(
            F.count("*").alias("c"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows


def train_language_models(labelled: DataFrame, held_back: int = 10, rejected_share: float = 0.002,
                          per_language: int = PER_LANGUAGE) -> LanguageModels:
    """Models from the rows of ``labelled`` (text, lang) with both values; a language with more than
    ``per_language`` rows is learned from about that many of them, picked at random.

    One text in ``held_back`` is kept out of the counts.  A language's limit is the cost per
    character that ``rejected_share`` of its own kept-out texts exceed."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    rows = rows.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in sizes.items()}, seed=1)
    back = F.pmod(F.xxhash64("text"), F.lit(held_back)) == 0
    counts = (rows.where(~back).mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    models = LanguageModels(_model_rows(counts).toArrow().to_pandas())
    limits = (_scored(rows.where(back).select(F.lit(0).cast("long").alias("doc_id"), "text", F.col("lang").alias("truth")), models, "truth")
              .where("lang_pred = truth").groupBy("truth")
              .agg(F.percentile_approx("nats", 1 - rejected_share, 1000).alias("limit")))
    models.limits = {r.truth: r.limit for r in limits.collect()}
    return models


def _scored(docs: DataFrame, models: LanguageModels, *more: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, "und"], object)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            cost = m.cross_entropy(texts) if m.languages else np.full((1, len(texts)), np.nan)
            known = ~np.isnan(cost[0])
            cost[:, ~known] = 0
            best = np.where(known, cost.argmin(0), len(names) - 1)
            # Evidence of twenty characters at each text's average rate, as a posterior.
            weight = np.exp(-20 * (cost - cost.min(0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.where(known, weight.max(0) / weight.sum(0), 0.0)),
                 pa.array(np.where(known, cost.min(0), 0.0)), *[batch.column(c) for c in more]],
                ["doc_id", "lang_pred", "score", "nats", *more])

    extra = "".join(f", {c} string" for c in more)
    return docs.select("doc_id", "text", *more).mapInArrow(
        score, f"doc_id long, lang_pred string, score double, nats double{extra}")


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text), one row out per row in.

    lang_pred is a learned language, or 'und' for a text that is null or has no letter (and for
    all texts if nothing was learned); score is the posterior of that language, from 0 to 1; nats
    the cost per character; rejected whether that is beyond the language's limit."""
    limit = F.lit(None).cast("double")
    for lang, most in models.limits.items():
        limit = F.when(F.col("lang_pred") == lang, F.lit(most)).otherwise(limit)
    return _scored(docs, models).withColumn(
        "rejected", (F.col("lang_pred") == "und") | F.coalesce(F.col("nats") > limit, F.lit(False)))
