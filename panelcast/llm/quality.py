"""Document quality from graded ratings, by ordinal cumulative-link regression.

The model is P(grade > g) = sigmoid(w . x - t_g): one weight per hashed word, shared by all grades,
and one threshold per step between grades, in rising order.  x marks which words a text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import id_and_text, small_batches, utf8

FEATURES = 1 << 18
LEAST = 0.4  # probability of the wanted grade below which a document is rejected


def word_features(text: bytes) -> np.ndarray:
    """Distinct hashed features of a text: its lower-cased words stripped of punctuation, and the
    punctuation that ends a word (which tells symbol litter and shouting from prose)."""
    raw = set(text.split())
    found = set()
    for word in raw:
        core = word.strip(b".,;:!?\"'()[]")
        found.add(core.lower())
        if not core.isalpha() and core.isascii():
            found.add(b"\x00" + core.lstrip(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        elif len(core) > 1 and core.isupper():
            found.add(b"\x01")
    found.discard(b"")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.unique((hashes % np.uint64(FEATURES)).astype(np.int32))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one less than there are grades

    def exceeds(self, features: list[np.ndarray]) -> np.ndarray:
        """P(grade > g) for every text and threshold."""
        margin = np.array([self.weights[f].sum() for f in features])
        return 1 / (1 + np.exp(np.clip(self.thresholds - margin[:, None], -50, 50)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 120, rate: float = 0.3,
               prior: float = 3.0) -> GradeModel:
    """Penalised maximum-likelihood fit by full-batch steps with per-weight scaling (Adam).
    ``grades`` count from 0; ``prior`` is the inverse variance of a weight, which keeps words of few texts near 0."""
    levels = max(2, int(grades.max(initial=0)) + 1)
    flat, sizes = np.concatenate([*features, np.zeros(0, np.int32)]), np.array([len(f) for f in features])
    useful = np.bincount(flat, minlength=FEATURES)[flat] >= 3  # words of one or two texts tell nothing about others
    owner, flat = np.repeat(np.arange(len(features)), sizes)[useful], flat[useful]
    share = np.array([(grades > g).mean() for g in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    values = np.r_[np.zeros(FEATURES), -np.log(share / (1 - share))]
    mean, square, at = np.zeros_like(values), np.zeros_like(values), np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = values[:FEATURES], values[FEATURES:]
        margin = np.bincount(owner, weights[flat], len(features))
        p = 1 / (1 + np.exp(np.clip(thresholds - margin[:, None], -50, 50)))
        edges = np.hstack([np.ones((len(p), 1)), p, np.zeros((len(p), 1))])
        slope, own = edges * (1 - edges), np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        upper, lower = slope[at, grades] / own, slope[at, grades + 1] / own
        of_threshold = np.bincount(grades + 1, lower, levels + 1) - np.bincount(grades, upper, levels + 1)
        gradient = np.r_[np.bincount(flat, (upper - lower)[owner], FEATURES) - prior * weights, of_threshold[1:-1]]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        pace = rate * min(1, 2 - 2 * step / (steps + 1))
        values += pace * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
        values[FEATURES:].sort()
    return GradeModel(values[:FEATURES], values[FEATURES:])


def train_quality(docs: DataFrame, ratings: DataFrame, most: int = 20_000) -> GradeModel | None:
    """Fit on whole texts of ``docs`` (doc_id, text) rated in ``ratings`` (doc_id, grade).

    At most ``most`` ratings are used, chosen by a hash of their id, and as many texts if ids repeat, which bounds the fit; null
    ids, texts and grades are left out.  None if nothing is left."""
    chosen = (ratings.select("doc_id", "grade").where("doc_id is not null and grade is not null")
              .orderBy(F.xxhash64("doc_id"), "grade").limit(most))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([word_features(t) for t in utf8(batch.column("text"))],
                                                 pa.list_(pa.int32()))], ["grade", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("grade", pa.int32()), ("features", pa.list_(pa.int32()))]))
        if rows.num_rows:
            features = rows.column("features").combine_chunks()
            bounds, values = features.offsets.to_numpy(), features.values.to_numpy()
            model = fit_grades([values[a:b] for a, b in zip(bounds, bounds[1:])], rows.column("grade").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.thresholds.tobytes()], pa.binary())],
                                             ["weights", "thresholds"])

    # The limit leaves one partition, so the fit is one task and only the model comes to the driver.
    model = (id_and_text(docs).where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select(F.col("grade").cast("int").alias("grade"), "text")
             .mapInArrow(featured, "grade int, features array<int>").limit(most)
             .mapInArrow(fitted, "weights binary, thresholds binary").collect())
    return GradeModel(*(np.frombuffer(bytes(v)) for v in model[0])) if model else None


def grade_judge(spark: SparkSession, model: GradeModel, wanted: int):
    """A column function of a text: its expected grade and the probability of ``wanted`` or more.
    A null text is judged as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        p = shared.value.exceeds([word_features((t or "").encode()) for t in texts])
        return pd.DataFrame({"expected_grade": p.sum(1), "tail_probability": p[:, wanted - 1]})

    return judge


def grade_documents(docs: DataFrame, model: GradeModel | None, wanted: int, least: float = LEAST) -> DataFrame:
    """Judge every whole text of ``docs`` (doc_id, text), one row out per row in: expected_grade,
    tail_probability (of a grade of ``wanted`` or more) and kept (that is at least ``least``).

    Without a model both figures are null and everything is kept."""
    if model is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("expected_grade"), none.alias("tail_probability"), F.lit(True).alias("kept"))
    judge = grade_judge(docs.sparkSession, model, wanted)
    return (docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")
            .withColumn("kept", F.col("tail_probability") >= least))


def accepted_documents(docs: DataFrame, model: GradeModel | None, wanted: int, least: float = LEAST) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``grade_documents`` would mark as kept."""
    if model is None:
        return docs
    return docs.where(grade_judge(docs.sparkSession, model, wanted)("text")["tail_probability"] >= least)
