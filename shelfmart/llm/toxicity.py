"""Toxic documents and their offending sentences, learnt from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences, only the bag has a label. Each
sentence gets a logistic score from its words and their beginnings, and the document's score
is their noisy-or, the chance that at least one sentence is toxic. Fitting the noisy-or to the
document labels makes the sentence scores single out the sentences that cause a label.

A text's length alone is no evidence. Fitting gives every sentence a small chance of its own, which
would add up over a long text, so a score counts only sentences well above it, and those with the
same evidence once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

_WORDS = re.compile(r"[^\W\d_]+")
_SENTENCES = re.compile(r"[^.!?\n]+")
#: Lengths of the word beginnings that serve as features beside the whole word.
PREFIXES = (3, 4, 5)
#: Sentences with a lower score than this don't count in a document's score.
LEAST_SENTENCE_SCORE = 0.05


def _features(word: str) -> list[str]:
    """A lower-case word itself (marked by a trailing space) and its beginnings."""
    return [f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence scores are the logistic of ``bias`` and the weights of the distinct features."""

    weights: dict[str, float]
    bias: float


class _Sentences:
    """Finds, sentence by sentence, which of the given features a text holds."""

    def __init__(self, features: dict[str, int]):
        self._features = features
        self._starts = {feature[:3].rstrip() for feature in features}

    def _held(self, words: set[str]) -> set[int]:
        likely = [word for word in words if word[:3] in self._starts]
        return {self._features[f] for w in likely for f in _features(w) if f in self._features}

    def read(self, text: str) -> tuple[int, list[tuple[int, int, set[int]]]]:
        """The number of sentences, and (start, end, features) of those with any feature."""
        if not self._held(set(_WORDS.findall(text.lower()))):
            return len(_SENTENCES.findall(text)), []
        total, found = 0, []
        for sentence in _SENTENCES.finditer(text):
            total += 1
            held = self._held(set(_WORDS.findall(sentence[0].lower())))
            if held:
                found.append((sentence.start(), sentence.end(), held))
        return total, found


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold a feature, summed over the task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORDS.findall((text or "").lower()))
            counts[toxic].update({f for word in words for f in _features(word)})
    names = list(counts[0].keys() | counts[1].keys())
    for start in range(0, len(names), 100_000):
        part = names[start : start + 100_000]
        yield pa.RecordBatch.from_pydict(
            {
                "feature": pa.array(part, pa.string()),
                "clean": pa.array([counts[0][f] for f in part], pa.int64()),
                "toxic": pa.array([counts[1][f] for f in part], pa.int64()),
            }
        )


def _select_features(sample: DataFrame, features: int) -> list[str]:
    """The features that tell toxic from clean documents best, at most ``features``."""
    counts = (
        sample.mapInArrow(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    totals = sample.agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    ).first()
    odds = F.log(
        (F.col("toxic") + 0.5) / (totals.toxic + 1) * (totals.clean + 1) / (F.col("clean") + 0.5)
    )
    best = (
        counts.where(F.col("toxic") >= 3)
        .withColumn("odds", odds)
        .where(F.col("odds") > 1)
        .orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "feature")
        .limit(features)
    )
    return [row.feature for row in best.collect()]


def _fit(rows: pa.Table, features: list[str], steps: int = 400) -> ToxicityModel:
    """Gradient descent (Adam) on the noisy-or's log loss.

    A row holds a document's label, its number of sentences without any selected feature, and
    for every other sentence the list of its features.
    """
    count = max(1, rows.num_rows)
    labels = rows["toxic"].to_numpy() == 1
    bare = rows["bare"].to_numpy().astype(float)
    held = rows["held"].combine_chunks()
    sentences = held.flatten()
    document = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy(zero_copy_only=False))
    sentence = np.repeat(np.arange(len(sentences)), pc.list_value_length(sentences).to_numpy(zero_copy_only=False))
    feature = sentences.flatten().to_numpy()
    weights = np.zeros(len(features) + 1)
    weights[-1] = -6.0  # the bias: a sentence without evidence is almost surely clean
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[feature], len(document)) + weights[-1]
        p = np.clip(1 / (1 + np.exp(-z)), 1e-12, 1 - 1e-9)
        p0 = 1 / (1 + np.exp(-weights[-1]))
        clean = np.bincount(document, np.log1p(-p), rows.num_rows) + bare * np.log1p(-p0)
        score = np.clip(-np.expm1(clean), 1e-12, 1)
        pull = np.where(labels, -np.exp(clean) / score, 1.0)
        down = pull[document] * p
        gradient = np.empty_like(weights)
        gradient[:-1] = np.bincount(feature, down[sentence], len(features)) / count
        gradient[-1] = (down.sum() + (pull * bare * p0).sum()) / count
        gradient[:-1] += 1e-5 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        step_size = 0.1 / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
        weights -= step_size * mean / (np.sqrt(square) + 1e-9)
    kept = {f: float(w) for f, w in zip(features, weights) if abs(w) > 0.05}
    return ToxicityModel(kept, float(weights[-1]))


def train(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000, features: int = 500
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    The model is fitted on a sample of at most ``max_documents`` labelled rows, the first in the
    order of a hash of doc_id. Their whole texts are read on the executors; the driver receives
    only which of at most ``features`` selected features each sentence holds. Rows with a null
    or other label are left out, repeated labels count once. Without a toxic row the model has
    no weights and scores every text near zero.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", "toxic")
    names = _select_features(sample, features)
    numbers = {name: number for number, name in enumerate(names)}

    def held_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentences = _Sentences(numbers)
        for batch in batches:
            bare, held = [], []
            for text in batch["text"].to_pylist():
                total, found = sentences.read(text or "")
                bare.append(total - len(found))
                held.append([sorted(features) for _, _, features in found])
            yield pa.RecordBatch.from_pydict(
                {
                    "toxic": batch["toxic"],
                    "bare": pa.array(bare, pa.int64()),
                    "held": pa.array(held, pa.list_(pa.list_(pa.int32()))),
                }
            )

    rows = sample.mapInArrow(held_features, "toxic int, bare long, held array<array<int>>")
    return _fit(rows.toArrow(), names)


def score(text: Column, model: ToxicityModel, threshold: float = 0.3) -> Column:
    """Struct of a text's ``score`` (0 to 1) and its ``offending`` sentences.

    ``offending`` lists start, end (code points, end exclusive) and score of each sentence that
    alone reaches ``threshold``. A null or empty text scores 0 and has no such sentence, and so
    does a text of any length whose sentences all stay below ``LEAST_SENTENCE_SCORE``.
    """
    numbers = {name: number for number, name in enumerate(model.weights)}
    weights, bias = np.array(list(model.weights.values()), float), model.bias
    kind = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"

    @F.arrow_udf(kind)
    def score_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sentences = _Sentences(numbers)
        for texts in batches:
            rows = []
            for text in texts:
                scores, offending = {}, []
                for start, end, held in sentences.read(text.as_py() or "")[1]:
                    evidence = frozenset(held)
                    if (p := scores.get(evidence)) is None:
                        p = float(1 / (1 + np.exp(-(bias + weights[sorted(held)].sum()))))
                        scores[evidence] = p
                    if p >= threshold:
                        offending.append({"start": start, "end": end, "score": p})
                counted = [min(p, 1 - 1e-12) for p in scores.values() if p >= LEAST_SENTENCE_SCORE]
                rows.append({"score": abs(float(np.expm1(np.log1p(-np.array(counted)).sum()))), "offending": offending})
            yield pa.array(
                rows,
                pa.struct(
                    [
                        ("score", pa.float64()),
                        (
                            "offending",
                            pa.list_(
                                pa.struct(
                                    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
                                )
                            ),
                        ),
                    ]
                ),
            )

    return score_text(text)
