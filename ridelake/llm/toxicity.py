"""Toxic spans and document scores by a linear-chain conditional random field.

Documents carry a label, words don't, so words are labelled first: a word (or the first
``PREFIX`` bytes of a longer word) is an offence if toxic training documents hold it far more
often than the others do, by a likelihood-ratio test that is stricter the more words are
tested. Copies of a document would count as evidence many times over, so only one of them is
used. The offences in toxic documents are the labelled tokens on which the chain is trained.
Each word's tag depends on the word, its prefix, the words beside it and the tag before it.

Forward and backward passes over a text give every word's probability of being part of an
offence. Their sum and their largest value make the document's score; words above one half
make its offending spans. At most ``SAMPLE`` labelled documents (on average, chosen by hash) of at most
``LONGEST_LESSON`` characters serve for training; every text is scored as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.fingerprints import gram_hashes
from ridelake.llm.words import byte_values, mixed, text_chunks, word_hashes

SAMPLE = 2500
LONGEST_LESSON = 50_000  # characters of a training text; bounds what the driver takes in
PREFIX = 6
STRIDE = 128
COPIED_RUN = 5  # words
LEAST_SEEN = 4  # documents that must hold a word before it can be an offence

# Words are runs of ASCII letters and of all other non-ASCII characters.
NOT_LETTERS = bytes(set(range(128)) - set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
VALUES = byte_values(NOT_LETTERS)
_WORD = re.compile(r"[A-Za-z\u0080-\U0010ffff]+")


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, prefix hashes, bounds) of runs of texts, in lower case.

    Lower case is taken letter by letter, so words keep their places.
    """
    for first, text, bounds in text_chunks(pc.utf8_lower(column)):
        words, starts, counts = word_hashes(text, bounds, VALUES)
        padded = np.concatenate([VALUES[text], np.zeros(PREFIX, np.uint64)])
        prefix, going = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
        ends = np.repeat(bounds[1:], np.diff(counts))
        for i in range(PREFIX):
            byte = padded[starts + i]
            going &= (byte != 0) & (starts + i < ends)
            prefix = prefix * np.uint64(0x100000001B3) + byte * going
        yield first, words, mixed(np.where(going, prefix, 0)), counts


def marginals(scores: np.ndarray, bounds: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Probability of tag 1 for every word of several chains laid end to end.

    ``scores`` are log odds of tag 1 by the word alone, ``turns`` the log weights from tag to
    tag. The step into a chain's first word has no memory, which separates the chains.
    """
    if not len(scores):
        return np.empty(0)
    steps = np.exp(turns)[None] * np.exp(np.stack([np.zeros_like(scores), scores], 1))[:, None, :]
    heads = bounds[:-1][np.diff(bounds) > 0]
    steps[heads] = np.exp(np.stack([np.zeros(len(heads)), scores[heads]], 1))[:, None, :]
    ahead = _pass(steps)
    # Backwards, a word's vector comes from the step into the word after it.
    after = np.concatenate([steps[1:], np.ones((1, 2, 2))])
    behind = _pass(after[::-1].transpose(0, 2, 1))[::-1]
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1)


def _pass(steps: np.ndarray) -> np.ndarray:
    """Normalised products of a row vector with the first 1, 2, ... of the 2 x 2 steps.

    The sequence is cut into equal stretches that are multiplied side by side: first each
    stretch's own product, then the vector at each start, then the vectors within.
    """
    count = len(steps)
    lanes = -(-count // STRIDE)
    grid = np.concatenate([steps, np.broadcast_to(np.eye(2), (lanes * STRIDE - count, 2, 2))])
    grid = grid.reshape(lanes, STRIDE, 2, 2).transpose(1, 0, 2, 3).copy()
    product = grid[0]
    for step in grid[1:]:
        product = product @ step
        product /= product.sum(axis=(1, 2), keepdims=True)
    vector, starts = np.array([0.5, 0.5]), np.empty((lanes, 1, 2))
    for lane in range(lanes):
        starts[lane, 0] = vector
        vector = vector @ product[lane]
        vector /= vector.sum()
    out = np.empty((STRIDE, lanes, 2))
    for i, step in enumerate(grid):
        starts = starts @ step
        starts /= starts.sum(axis=2, keepdims=True)
        out[i] = starts[:, 0]
    return out.transpose(1, 0, 2).reshape(-1, 2)[:count]


class Tagger:
    """The trained chain: known words and prefixes, their weights, and the score's scale."""

    def __init__(self, known: np.ndarray):
        self.known = known  # sorted hashes of words and prefixes that may mark an offence
        self.weights = np.zeros((4, len(known) + 1))  # word, prefix, word before, word after
        self.bias = -4.0
        self.turns = np.zeros((2, 2))
        self.scale = np.array([-4.0, 4.0, 4.0])

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash among the known ones; the last index for all others."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def observed(self, words: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """The four known features of every word."""
        word, none = self.places(words), len(self.known)
        return np.stack([word, self.places(prefixes), np.append(none, word[:-1])[:len(word)],
                         np.append(word[1:], none)[:len(word)]])

    def tag(self, seen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scores = self.bias + sum(w[f] for w, f in zip(self.weights, seen))
        return marginals(scores, bounds, self.turns)

    def evidence(self, tags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: 1, the log of one plus the expected offending words, the surest word."""
        ends = np.concatenate([[0.0], np.cumsum(tags)])
        total = np.maximum(ends[bounds[1:]] - ends[bounds[:-1]], 0)
        top, full = np.zeros(len(total)), np.diff(bounds) > 0
        if full.any():
            top[full] = np.maximum.reduceat(tags, bounds[:-1][full])
        return np.stack([np.ones(len(total)), np.log1p(total), top], 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def offences(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Words and prefixes that toxic documents hold far more often than the others."""
    keys = [np.unique(np.concatenate(d)) for d in docs]
    owner = np.repeat(toxic, [len(k) for k in keys])
    names, at = np.unique(np.concatenate(keys), return_inverse=True)
    bad = np.bincount(at[owner], minlength=len(names)).astype(float)
    good = np.bincount(at[~owner], minlength=len(names)).astype(float)
    share, n_bad, n_good = (bad + good) / len(docs), toxic.sum(), (~toxic).sum()

    def surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    ratio = 2 * (surprise(bad, share * n_bad) + surprise(n_bad - bad, (1 - share) * n_bad)
                 + surprise(good, share * n_good) + surprise(n_good - good, (1 - share) * n_good))
    seen = bad + good >= LEAST_SEEN
    # Of so many random words, less than one is expected to exceed this.
    limit = 2 * np.log(max(1, seen.sum())) - 2
    return names[seen & (ratio > limit) & (bad / n_bad > 8 * (good + 0.1) / n_good)]


def without_copies(docs: list[tuple[np.ndarray, np.ndarray]]) -> list[int]:
    """Places of documents that share none of three smallest hashes of word runs with one before."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for place, (words, _) in enumerate(docs):
        runs = gram_hashes(words, min(COPIED_RUN, len(words))) if len(words) else words
        marks = {(i, int(mixed(runs + np.uint64(i)).min())) for i in range(3) if len(runs)}
        if not marks & seen:
            kept.append(place)
            seen |= marks
    return kept


def fit(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, steps: int = 40) -> Tagger:
    """Train the chain on labelled words, then the document score on the same documents."""
    model = Tagger(offences(docs, toxic))
    bounds = np.concatenate([[0], np.cumsum([len(w) for w, _ in docs])])
    seen = np.hstack([model.observed(*d) for d in docs])
    none = len(model.known)
    truth = ((seen[0] < none) | (seen[1] < none)) & np.repeat(toxic, np.diff(bounds))
    inner = np.ones(len(truth), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    inner = np.flatnonzero(inner)
    pairs = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4).reshape(2, 2) + 1.0
    model.turns = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    size = np.array([np.bincount(f, minlength=none + 1) for f in seen]) + 1.0
    for _ in range(steps):
        error = truth - model.tag(seen, bounds)
        for w, f, n in zip(model.weights, seen, size):
            w += 2.0 * (np.bincount(f, error, none + 1) - 0.02 * w) / np.sqrt(n)
            w[none] = 0.0
        np.clip(model.weights, -8, 8, out=model.weights)
        model.bias += 4.0 * error.sum() / max(1.0, truth.sum())
    rows = model.evidence(model.tag(seen, bounds), bounds)
    for _ in range(50):  # Newton steps of a slightly damped logistic regression
        p = sigmoid(rows @ model.scale)
        slope = rows.T @ (toxic - p) - 0.1 * model.scale
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(3)
        model.scale = model.scale + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """Train on (doc_id, text) and (doc_id, label) rows; None unless both labels occur.

    Half of the sample is drawn from each label, or all of a label that has fewer. Other
    columns are not read.
    """
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return None
    draw = F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(1_000_000))

    def drawn(label: int) -> Column:
        share = min(1.0, sample / 2 / counts[label])
        return (F.col("label") == label) & (draw < int(1e6 * share) + 1)

    texts = docs.select("doc_id", F.col("text").alias("text")).filter(
        F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_LESSON)
    chosen = F.broadcast(labels.filter(drawn(0) | drawn(1)).select("doc_id", "label"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, prefixes, bounds in features(batch.column(2)):
                cut = [(words[a:b].tobytes(), prefixes[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(cut)), batch.column(1).slice(first, len(cut)),
                     pa.array([c[0] for c in cut], pa.binary()), pa.array([c[1] for c in cut], pa.binary())],
                    names=["doc_id", "label", "words", "prefixes"])

    rows = (texts.join(chosen, "doc_id").select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
            .mapInArrow(hashed, "doc_id long, label int, words binary, prefixes binary")
            .orderBy("doc_id").collect())
    if len({r["label"] for r in rows}) < 2:
        return None
    texts = [(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["prefixes"], np.uint64)) for r in rows]
    kept = without_copies(texts)
    toxic = np.array([rows[i]["label"] == 1 for i in kept])
    return fit([texts[i] for i in kept], toxic) if 0 < toxic.sum() < len(kept) else None


def spans(text: str, sure: np.ndarray) -> list[tuple[int, int]]:
    """Code point spans of the words whose places are in ``sure``, joined when side by side."""
    found: list[tuple[int, int]] = []
    last, wanted = -2, set(sure.tolist())
    for place, word in enumerate(_WORD.finditer(text)):
        if place in wanted:
            start = found.pop()[0] if place == last + 1 else word.start()
            found.append((start, word.end()))
            last = place
    return found


def score(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """(doc_id, score, spans) of every text: its toxicity and the offending places.

    Null texts count as empty and get the lowest score; every text gets 0 when nothing could
    be learned. Other columns are not read.
    """
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, places = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for first, words, prefixes, bounds in features(batch.column(1)) if model else ():
                tags = model.tag(model.observed(words, prefixes), bounds)
                scores[first:first + len(bounds) - 1] = sigmoid(model.evidence(tags, bounds) @ model.scale)
                sure = np.flatnonzero(tags > 0.5)
                owner = np.searchsorted(bounds, sure, "right") - 1
                for row in np.unique(owner):
                    text = batch.column(1)[first + int(row)].as_py()
                    places[first + int(row)] = [{"start": a, "end": b} for a, b in
                                                spans(text, sure[owner == row] - bounds[row])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(places, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64())])))], names=["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tag, f"doc_id {kind}, score double, spans array<struct<start:long,end:long>>")
