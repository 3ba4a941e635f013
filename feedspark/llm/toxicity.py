"""Toxicity of texts: a linear classifier over character n-grams.

Each n-gram's feature is scaled by its naive Bayes log-count ratio, how much
more often toxic training texts hold it than others.  A logistic regression
on the scaled features gives the score.  N-grams are hashed, and those whose
ratio could be chance are left out, so that long texts do not gather noise.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.llm.tables import beside, read_corpus, stored

#: Lengths of n-grams in code points, and how many buckets they are hashed to.
LENGTHS, BUCKETS = (4, 5, 6), 1 << 20
#: Buckets whose counts one task adds up.
RANGE = 1 << 14


@dataclass(frozen=True)
class Training:
    """Settings of the fit."""

    #: Labelled texts used at most: those with the smallest hashes of their ids.
    sample: int = 20_000
    #: Features kept at most, and how many standard deviations from chance they must be.
    features: int = 4096
    least_deviation: float = 4.0
    smoothing: float = 1.0
    penalty: float = 1e-3
    steps: int = 400


@dataclass(frozen=True)
class Model:
    """``slot`` gives each bucket's feature (0: none); ``weight`` belongs to the features.

    Without a ``bias`` nothing is known about any text.
    """

    slot: np.ndarray
    weight: np.ndarray
    bias: float | None

    def score(self, text: str | None) -> float | None:
        """The chance that ``text`` is toxic, 0 to 1; null if unknown."""
        if self.bias is None:
            return None
        there = np.zeros(len(self.weight), dtype=bool)
        for buckets in ngrams(text):
            there[self.slot[buckets]] = True
        there[0] = False
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[there].sum(), -30, 30))))


#: Code points below 128: letters in lower case, digits as they are, all else a space.
FOLD = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)], dtype=np.uint32)


def ngrams(text: str | None) -> list[np.ndarray]:
    """The buckets of all n-grams of the folded text, an array for each length."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(codes < 128, FOLD[codes & 127], codes).astype(np.uint32)
    hashed, found = codes, []
    for n in range(2, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in LENGTHS:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return found


def _features(labelled: DataFrame) -> DataFrame:
    """``label`` and ``grams``, the distinct buckets of each text."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                grams = [np.unique(np.concatenate([np.empty(0, np.uint32), *ngrams(t)])).astype("<u4").tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(grams, pa.binary())], ["label", "grams"])

    return labelled.mapInArrow(run, "label int, grams binary")


def _telling(features: DataFrame, size: np.ndarray, training: Training) -> DataFrame:
    """The buckets that tell labels apart, with the texts of each label that hold them.

    ``size`` has the number of texts of each label.  The counts of a range of
    buckets meet in one task, which returns its best ones; so no process gets
    the counts of all buckets from all tasks.
    """
    def count(batches):
        counts = np.zeros((BUCKETS, 2), dtype="<u4")
        for batch in batches:
            for label, grams in zip(*batch.columns, strict=True):
                counts[np.frombuffer(grams.as_py(), dtype="<u4"), label.as_py()] += 1
        held = np.flatnonzero(counts.any(axis=1)).astype("<u4")
        parts = np.split(held, np.searchsorted(held, np.arange(RANGE, BUCKETS, RANGE)))
        for k, part in enumerate(parts):
            if len(part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (part, counts[part]))], ["range", "buckets", "counts"])

    def choose(table: pa.Table) -> pa.Table:
        first = table.column("range")[0].as_py() * RANGE
        counts = np.zeros((2, RANGE))
        for buckets, found in zip(table.column("buckets"), table.column("counts"), strict=True):
            counts[:, np.frombuffer(buckets.as_py(), dtype="<u4") - first] += np.frombuffer(found.as_py(), dtype="<u4").reshape(-1, 2).T
        share = counts / size[:, None]
        pooled = (counts.sum(axis=0) + 1) / (size.sum() + 2)
        deviation = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) * (1 / size).sum())
        best = np.argsort(-deviation, kind="stable")[:training.features - 1]
        best = best[deviation[best] >= training.least_deviation]
        return pa.table({"bucket": best + first, "deviation": deviation[best], "other": counts[0, best], "toxic": counts[1, best]})

    counted = features.mapInArrow(count, "range int, buckets binary, counts binary")
    return counted.groupBy("range").applyInArrow(choose, "bucket long, deviation double, other double, toxic double")


def _chosen(features: DataFrame, slot: np.ndarray) -> DataFrame:
    """``label`` and ``held``, the features in ``slot`` that each text holds."""
    def run(batches):
        for batch in batches:
            found = [slot[np.frombuffer(g, dtype="<u4")] for g in batch.column(1).to_pylist()]
            held = [np.unique(f[f > 0]).tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())], ["label", "held"])

    return features.mapInArrow(run, "label int, held binary")


def fit(labelled: DataFrame, training: Training = Training(), id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the classifier on rows with label 1 (toxic) or 0; other labels are ignored.

    No more than ``training.sample`` rows are used, however many there are.
    Without rows of both labels there is nothing to tell texts apart by: a
    warning says so, and every score is null.
    """
    known = labelled.where(F.col(label_col).isin(0, 1))
    chosen = known.select(F.xxhash64(id_col).alias("order"), F.col(id_col).alias("id")).orderBy("order", "id").limit(training.sample)
    last = chosen.agg(F.max("order")).first()[0]
    sample = known.where(F.xxhash64(id_col) <= F.lit(last)).select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    rows = stored(_features(sample), "toxicity-sample")

    size, slot = np.zeros(2), np.zeros(BUCKETS, dtype=np.uint16)
    for row in rows.groupBy("label").agg(F.count(F.lit(1)).alias("texts")).collect():
        size[row["label"]] = row["texts"]
    if not size.all():
        warnings.warn(f"toxicity is unknown: {size[1]:.0f} toxic and {size[0]:.0f} other texts to learn from", stacklevel=2)
        return Model(slot, np.zeros(1), None)
    bias = float(np.log((size[1] + 0.5) / (size[0] + 0.5)))
    best = _telling(rows, size, training).orderBy(F.desc("deviation"), "bucket").limit(training.features - 1).collect()
    slot[[row["bucket"] for row in best]] = np.arange(1, len(best) + 1)
    counts = np.array([[row[name] for row in best] for name in ("other", "toxic")])
    smooth = (counts + training.smoothing) / (size[:, None] + 2 * training.smoothing)
    ratio = np.concatenate([[0.0], np.log(smooth[1] / smooth[0])])

    held, label = [], []
    for row in _chosen(rows, slot).toLocalIterator():
        held.append(np.frombuffer(row["held"], dtype=np.uint16))
        label.append(row["label"])
    weight, bias = _regression(held, np.array(label, dtype=float), ratio, bias, training)
    return Model(slot, weight * ratio, bias)


def _regression(held: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, bias: float, training: Training) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by accelerated gradient descent.

    Text i has the value ``ratio[f]`` for each feature f in ``held[i]``, else 0.
    """
    text = np.repeat(np.arange(len(held)), [len(h) for h in held])
    feature = np.concatenate([np.empty(0, np.int64), *held]).astype(np.int64)
    value = ratio[feature]
    along = lambda weight: np.bincount(text, value * weight[feature], minlength=len(y))
    back = lambda error: np.bincount(feature, value * error[text], minlength=len(ratio))

    weight = ahead = np.zeros(len(ratio))
    direction = np.ones(len(ratio))
    for _ in range(12):  # power iteration: the largest curvature bounds the step
        direction = back(along(direction))
        direction /= np.linalg.norm(direction) or 1
    step = 1 / (0.25 * float(np.linalg.norm(along(direction))) ** 2 / len(y) * 1.1 + 0.25 + training.penalty)
    bias_ahead = bias
    for k in range(training.steps):
        error = 1 / (1 + np.exp(-np.clip(along(ahead) + bias_ahead, -30, 30))) - y
        new = ahead - step * (back(error) / len(y) + training.penalty * ahead)
        new_bias = bias_ahead - step * error.mean()
        momentum = k / (k + 3)
        ahead, bias_ahead = new + momentum * (new - weight), new_bias + momentum * (new_bias - bias)
        weight, bias = new, new_bias
    return weight, float(bias)


def score(df: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``df`` with each whole text's score in the column ``name``, replaced if it is there.

    Null and empty texts are scored like a text without any feature; repeated
    rows are scored alike.
    """
    df = df.drop(name)
    at = df.columns.index(text_col)
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                scores = pa.array([model.score(t) for t in part.column(at).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], schema.names)

    return df.mapInArrow(run, schema)


#: A text is toxic from this score on.
THRESHOLD = 0.3


def held_out(id_col: str = "doc_id"):
    """Whether a row's label is kept from training, to test the classifier with."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def model_of(spark: SparkSession, base: str) -> Model:
    """The classifier fitted to the labelled ``documents``, without the rows held out."""
    labels = read_corpus(spark, base, "labels").where(~held_out()).select("doc_id", "toxic")
    return fit(read_corpus(spark, base, "documents").select("doc_id", "text").join(labels, "doc_id"))


def scored_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every row of ``documents``; score and prediction are null if unknown."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    scored = score(docs, model_of(spark, base))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def harmless_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The rows of ``docs`` that are not known to be toxic, with all their columns.

    Null and empty texts are scored like others.  Repeated rows stay or go
    together; an empty table stays empty.
    """
    known = F.coalesce(F.col("toxicity") < THRESHOLD, F.lit(True))
    return beside(docs, "toxicity", lambda rows: score(rows, model_of(spark, base), name="toxicity").where(known))
