"""Text quality by learning from trusted positives and unlabelled web text.

Only positive examples are trusted; everything else is unlabelled and holds both kinds. With
the share of positives among all texts (the class prior) known, the risk of a classifier can
still be estimated: what unlabelled texts cost as negatives, less what the positives among
them are known to cost. That difference can't be negative for the true risk, so when the
estimate falls below zero the step is taken the other way, which keeps the classifier from
fitting the positives by heart.

The class prior is estimated from the same two samples. A first classifier, fitted on one half
of them, scores the other half. Among the texts it scores highest hardly any are negative, so
there the share of unlabelled texts, over that of positives, tells how many are positive.

The classifier is logistic in thresholds on a few measures of a text's form. It is fitted on
at most ``SAMPLE`` positives and as many unlabelled texts (on average, chosen by hash), and
scores every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 8000
MEASURES = 15
QUANTILES = (0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.98)

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
            b" \t\r\n", b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))]
_IN_CLASS = np.array([[i in c for c in _CLASSES] for i in range(256)], np.float64)


def measures(text: str | None) -> np.ndarray:
    """Measures of a text's form: shares of character classes, word and line repetition."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    shares = counts / max(1, counts.sum())
    used = shares[shares > 0]
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return np.concatenate([shares @ _IN_CLASS, [
        np.log1p(len(text)), len(text) / n, len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
        -(used * np.log(used)).sum()]])


def _measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(t.as_py()) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)],
                                              pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*keep, "measures"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, "text").mapInArrow(measure, f"{fields}, measures array<double>")


class Classifier:
    """Logistic in indicators of measures above thresholds."""

    def __init__(self, thresholds: np.ndarray):
        self.thresholds = thresholds  # rows of (measure, limit)
        self.weights = np.zeros(len(thresholds) + 1)

    def indicators(self, rows: np.ndarray) -> np.ndarray:
        above = rows[:, self.thresholds[:, 0].astype(int)] > self.thresholds[:, 1]
        return np.hstack([above, np.ones((len(rows), 1))]).astype(np.float64)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.indicators(rows) @ self.weights, -30, 30)))


def risk(weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray,
         prior: float) -> tuple[tuple[float, float], np.ndarray]:
    """The risks from positives and from negatives, and the slope to follow downhill.

    Rows are indicators. While the estimated risk from negatives is below zero, the slope
    leads it back up and the positives have no say.
    """
    sp, su = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positives, unlabelled))
    as_positive = -prior * np.log(np.maximum(sp, 1e-12)).mean()
    as_negative = (-np.log1p(-np.minimum(su, 1 - 1e-12)).mean()
                   + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean())
    slope = su @ unlabelled / len(unlabelled) - prior * (sp @ positives) / len(positives)
    if as_negative < 0:
        return (as_positive, as_negative), -slope
    return (as_positive, as_negative), slope - prior * ((1 - sp) @ positives) / len(positives)


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """Minimise the non-negative positive-unlabelled risk with logistic loss by Adam."""
    limits = [(m, q) for m in range(unlabelled.shape[1])
              for q in np.unique(np.quantile(unlabelled[:, m], QUANTILES))]
    model = Classifier(np.array(limits))
    p, u = model.indicators(positives), model.indicators(unlabelled)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        _, slope = risk(model.weights, p, u, prior)
        slope = slope + decay * model.weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        model.weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled texts, from a classifier's scores of both.

    Above any limit, the unlabelled share over the positive share is at least the prior. The
    smallest ratio counts, with an allowance for chance where few texts lie above a limit.
    """
    limits = np.unique(positives)
    sure, free = (1 - np.searchsorted(np.sort(scores), limits) / len(scores) for scores in (positives, unlabelled))
    chance = np.sqrt(np.log(40) / 2) * (len(positives) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((free + chance) / sure)
    return float(np.clip(free[best] / sure[best], 1 / (1 + len(unlabelled)), 1))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Fit on (doc_id, text) and (doc_id, label) rows; None unless some positive has a document.

    Labels other than 1 are not used.
    """
    positives = labels.filter(F.col("label") == 1).select("doc_id", "label")
    known = positives.count()
    if not known:
        return None

    def drawn(seed: int, of: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(1e6 * min(1, sample / of)) + 1

    trusted = positives.filter(drawn(3, known))
    rows = (docs.select("doc_id", "text", drawn(4, max(1, docs.count())).alias("free"))
            .join(F.broadcast(trusted), "doc_id", "left").withColumn("trusted", F.col("label").isNotNull())
            .filter("free or trusted"))
    found = _measured(rows, ["doc_id", "free", "trusted"]).orderBy("doc_id").toPandas()
    all_rows = np.array(found["measures"].tolist()).reshape(-1, MEASURES)
    free, sure = found["free"].to_numpy(bool), found["trusted"].to_numpy(bool)
    if not sure.any():
        return None
    samples = [all_rows[sure], all_rows[free] if free.any() else all_rows]
    first = fit(*[rows[::2] for rows in samples], prior=0.5)
    return fit(*samples, class_prior(*[first.score(rows[1::2] if len(rows) > 1 else rows) for rows in samples]))


def score(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """(doc_id, score) of every text; 0.5 when nothing could be learned.

    Null texts count as empty; other columns are not read.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measures(t.as_py()) for t in batch.column(1)]).reshape(-1, MEASURES)
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double")
