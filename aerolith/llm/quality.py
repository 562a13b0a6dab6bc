"""Quality classifier by co-training on two views of a document.

One classifier sees the text (its words, and how much of it is punctuation,
capitals, digits or repetition), the other only what is known about it: the
language, the source and the length.  Both start from the labelled documents.
In each round Spark scores all documents without a label, and of those that one
of them is sure of, some become training examples for the other.  In the end both
scores are weighed against each other on labelled documents that neither was
trained on.

What a classifier is fitted to is bounded, however large the corpus is; each
round and the final scoring are passes over all documents that move no texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.words import plain_words

#: Labelled documents used for training, about.
LABELLED_ROWS = 10_000
ROUNDS = 2
#: Probability from which a view is sure, and how many documents of each kind it passes on in a round.
SURE = 0.97
PASSED_ON = 500
#: Documents of the sample that a feature must occur in.
LEAST_ROWS = 3

_SLOTS = 1 << 18
_STEPS = 200
_PACE = 0.3
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))


def text_features(text: str | None) -> np.ndarray:
    """Numbers of the features that a text has: one for each distinct word, and
    one for the step on which each of its measures lies."""
    raw = (text or "").encode("utf-8", "replace")
    words = plain_words(text)
    distinct = set(words)
    size = len(raw) or 1
    without = (len(raw.translate(None, chars)) for chars in (_PUNCTUATION, _CAPITALS, _DIGITS))
    measures = [int(20 * math.sqrt((len(raw) - n) / size)) for n in without]
    measures.append(int(4 * math.log2(1 + size / (len(words) or 1))))
    measures.append(int(8 * math.log2((len(words) or 1) / (len(distinct) or 1))))
    slots = np.fromiter(map(crc32, distinct), np.uint32, len(distinct)) % _SLOTS
    steps = [_SLOTS + 64 * k + min(step, 63) for k, step in enumerate(measures)]
    return np.unique(np.append(slots, steps)).astype(np.int32)


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Numbers of the features of what is known about a document."""
    length = int(2 * math.log2(1 + max(n_chars or 0, 0)))
    facts = (f"lang {lang}", f"source {source}", f"length {length}", f"{lang} {length}")
    return np.unique([crc32(f.encode("utf-8", "replace")) % _SLOTS for f in facts]).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression whose features are scaled by how
    unevenly they fall on the two classes; the last weight is the constant.
    Features of fewer than ``LEAST_ROWS`` documents have no weight."""
    n_good, n_bad = max(good.sum(), 1), max(len(good) - good.sum(), 1)
    slots = np.concatenate(features)
    used = np.flatnonzero(np.bincount(slots, minlength=_SLOTS + 512) >= LEAST_ROWS)
    column = np.full(_SLOTS + 512, -1)
    column[used] = np.arange(len(used))
    column, of = column[slots], np.repeat(np.arange(len(features)), [len(f) for f in features])
    column, of = column[column >= 0], of[column >= 0]
    sums = lambda values: np.bincount(column, values[of], len(used))
    rate = np.log((sums(good) + 1) / (n_good + 2)) - np.log((sums(1.0 - good) + 1) / (n_bad + 2))
    share = np.where(good > 0, 0.5 / n_good, 0.5 / n_bad)
    scale = rate[column]
    weights, mean, square = (np.zeros(len(used) + 1) for _ in range(3))
    for step in range(1, _STEPS + 1):
        scores = np.bincount(of, weights[column] * scale, len(features)) + weights[-1]
        error = share * (_sigmoid(scores) - good)
        slope = np.append(sums(error) * rate + 1e-5 * weights[:-1], error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= _PACE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(_SLOTS + 513)
    out[used], out[-1] = weights[:-1] * rate, weights[-1]
    return out


def _score(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[f].sum() for f in features]) + weights[-1]


def calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Factors for each view's score and a constant, that give the log-odds."""
    x = np.column_stack((scores, np.ones(len(scores))))
    scale = np.maximum(np.abs(x).max(axis=0, initial=0.0), 1.0)
    x, factors = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ factors)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        factors -= np.linalg.solve(curve, x.T @ (p - good) + 1e-2 * factors)
    return factors / scale


def _best_cut(p: np.ndarray, good: np.ndarray) -> float:
    """Probability that parts good from bad with the fewest errors in either."""
    order = np.argsort(p)
    p, good = p[order], good[order]
    bad_below = np.append(0, np.cumsum(1 - good)) / max((1 - good).sum(), 1)
    good_below = np.append(0, np.cumsum(good)) / max(good.sum(), 1)
    k = int(np.argmax(bad_below - good_below))
    return float((p[max(k - 1, 0)] + p[min(k, len(p) - 1)]) / 2) if k else 0.0


@dataclass
class Classifier:
    """Weights of both views, how they combine, and from where a document is kept."""

    text: np.ndarray
    metadata: np.ndarray
    factors: np.ndarray
    cut: float

    def probability(self, texts: list[np.ndarray], metadata: list[np.ndarray]) -> np.ndarray:
        views = np.column_stack((_score(texts, self.text), _score(metadata, self.metadata)))
        return _sigmoid(views @ self.factors[:-1] + self.factors[-1])


#: Features of a document in both views.
Views = tuple[np.ndarray, np.ndarray]


def co_train(documents: list[Views], good: np.ndarray, sure: Callable[..., Iterable[tuple[int, int, int, Views]]]) -> Classifier:
    """Train on labelled ``documents``, whose ``good`` is 1 or 0, and in each round
    on what the views are ``sure`` of: called with the weights and calibration of
    both, it gives a view, its opinion, and a document's number and features.
    Without examples of both kinds every document is kept."""
    held, answers = documents[::5], good[::5]
    if min((answers == 1).sum(), (answers == 0).sum()) == 0:
        nothing = np.zeros(_SLOTS + 513)
        return Classifier(nothing, nothing, np.zeros(3), 0.0)
    taught = [(d, g) for i, (d, g) in enumerate(zip(documents, good)) if i % 5]
    learnt: tuple[dict, dict] = ({}, {})
    for round_ in range(ROUNDS + 1):
        examples = [[(d[k], g) for d, g in [*taught, *learnt[k].values()]] for k in (0, 1)]
        weights = [fit([f for f, _ in e], np.array([g for _, g in e], float)) for e in examples]
        scores = [_score([d[k] for d in held], w) for k, w in enumerate(weights)]
        if round_ < ROUNDS:
            factors = [calibrate(s[:, None], answers) for s in scores]
            for view, opinion, number, document in sure(weights, factors):
                learnt[1 - view][number] = document, opinion
    both = np.column_stack(scores)
    factors = calibrate(both, answers)
    return Classifier(*weights, factors, _best_cut(_sigmoid(both @ factors[:-1] + factors[-1]), answers))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first two columns, and the features of the document in the others."""
    for batch in batches:
        text, *facts = (c.to_pylist() for c in batch.columns[2:])
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:2], pa.array([text_features(t).tobytes() for t in text], pa.binary()),
            pa.array([metadata_features(*m).tobytes() for m in zip(*facts)], pa.binary())],
            names=["number", "label", "text", "metadata"])


def _opinions(weights: list[np.ndarray], factors: list[np.ndarray]):
    """Who is sure of which documents: view, opinion and the document's number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, *facts = (c.to_pylist() for c in batch.columns[1:])
            numbers = batch.column(0).to_numpy()
            for view, features in enumerate(([text_features(t) for t in text], [metadata_features(*m) for m in zip(*facts)])):
                p = _sigmoid(factors[view][0] * _score(features, weights[view]) + factors[view][1])
                for opinion, certainty in ((1, p), (0, 1 - p)):
                    some = np.sort(numbers[certainty >= SURE])[:PASSED_ON]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), view, np.int32)), pa.array(np.full(len(some), opinion, np.int32)), pa.array(some)],
                        names=["view", "opinion", "number"])

    return run


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Co-train on ``documents`` and their ``labels``.

    A document is good if its quality is 1 and it isn't toxic; rows of
    ``labels`` with a null, and ids with contradicting rows, don't count.
    Labelled documents are chosen by a hash of the doc_id, and those that a view
    is sure of by a hash of id and text, so they are the same each time.
    """
    judged = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.expr("int(quality = 1 AND toxic = 0)").alias("good"))
    judged = judged.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
                          < LABELLED_ROWS / max(judged.count(), 1))
    judged = judged.groupBy("id").agg(F.min("good").alias("label"), F.max("good").alias("most")).where("label = most").drop("most")
    judged = F.broadcast(stored(judged, "training-labels"))
    facts = ["text", "lang", "source", "n_chars"]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("number"),
                             "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars"))
    same = F.col("doc_id") == F.col("id")
    schema = "number long, label int, text binary, metadata binary"

    def read(rows: DataFrame) -> list[tuple[int, int, Views]]:
        found = rows.select("number", "label", *facts).mapInArrow(_features, schema).collect()
        views = {(r["number"], r["label"]): tuple(np.frombuffer(r[v], np.int32) for v in ("text", "metadata")) for r in found}
        return [(*key, views[key]) for key in sorted(views)]

    def sure(weights: list[np.ndarray], factors: list[np.ndarray]) -> Iterator[tuple[int, int, int, Views]]:
        free = texts.join(judged, same, "left_anti").select("number", *facts)
        opinions = free.mapInArrow(_opinions(weights, factors), "view int, opinion int, number long")
        place = F.row_number().over(Window.partitionBy("view", "opinion").orderBy("number"))
        chosen = opinions.withColumn("place", place).where(F.col("place") <= PASSED_ON).collect()
        numbers = sorted({r["number"] for r in chosen})
        wanted = F.broadcast(documents.sparkSession.createDataFrame([(n, 0) for n in numbers], "number long, label int"))
        views = {number: document for number, _, document in read(texts.join(wanted, "number"))}
        for row in sorted(chosen):
            yield row["view"], row["opinion"], row["number"], views[row["number"]]

    known = read(texts.join(judged, same))
    return co_train([document for *_, document in known], np.array([label for _, label, _ in known]), sure)


def quality_score(classifier: Classifier) -> Column:
    """The probability that a row of documents is good, as a column."""

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        facts = zip(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())
        return pa.array(classifier.probability(
            [text_features(t.as_py()) for t in text], [metadata_features(*f) for f in facts]))

    return score("text", "lang", "source", F.col("n_chars").cast("long"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``documents`` with ``quality_score`` and ``keep``.

    ``quality_score`` is the calibrated probability that the document is good,
    ``keep`` whether it reaches the cut that parts good from bad best on the
    held-out labels.  Null and empty texts and unknown sources are scored like
    any other; repeated rows get equal scores.  Without labels of both kinds
    every row scores 0.5 and is kept.  Columns with these two names are replaced.
    """
    classifier = train(documents, labels)
    scored = documents.withColumn("quality_score", quality_score(classifier))
    return scored.withColumn("keep", F.col("quality_score") >= F.lit(classifier.cut))
