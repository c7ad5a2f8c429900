"""Document quality from the quality of lines.

A linear-chain conditional random field labels each line of a text good or bad
from how the line and its two neighbours look, and from the labels beside it.
The document's score is the mean probability that its lines are good, weighted
by their lengths and then fitted to the document labels.

Only documents carry labels, so the lines of a good document count as good; in
a bad document those that look like them do too.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

UPPER, LOWER, DIGITS = (s.encode() for s in (string.ascii_uppercase, string.ascii_lowercase, string.digits))
USUAL = b" .,;:'\"-()?"
SYMBOLS = bytes(set(string.punctuation.encode()) - set(USUAL))
FEATURES = 7


def line_features(line: bytes) -> tuple[float, ...]:
    """How a line looks: shares of kinds of characters and of words said twice, and word length."""
    words, size = line.split(), max(1, len(line))
    count = lambda kind: size - len(line.translate(None, kind)) if line else 0
    upper, lower, usual, symbols = count(UPPER), count(LOWER), count(USUAL), count(SYMBOLS)
    number = max(1, len(words))
    return (upper / (upper + lower + 1), count(DIGITS) / size, (usual - number + 1) / size,
            symbols / size, min(1.0, symbols / number), sum(map(eq, words, words[1:])) / number, log1p(size / number))


class Lines:
    """The lines of some texts, as arrays: features, weights, and where each text starts."""

    def __init__(self, texts: list[str | None]):
        lines = [[x for x in (t or "").encode().split(b"\n") if x and not x.isspace()] for t in texts]
        self.sizes = np.array([len(x) for x in lines], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.weights = np.array([len(x) for own in lines for x in own], float)
        own = np.array([line_features(x) for some in lines for x in some], float).reshape(-1, FEATURES)
        # Features of the lines before and after, zero at the ends of a text.
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        first = self.starts[self.sizes > 0]
        before[first] = 0
        after[first - 1] = 0
        self.features = np.hstack([own, own ** 2, before, after, np.ones((len(own), 1))])
        # Texts by falling number of lines, so that those with a line t come first.
        self.order = np.argsort(-self.sizes, kind="stable")
        self.texts = np.repeat(np.arange(len(texts)), self.sizes)

    def steps(self):
        """For t = 0, 1, ...: the t-th line of every text that has one."""
        sizes, starts = self.sizes[self.order], self.starts[self.order]
        for t in range(sizes[0] if len(sizes) else 0):
            yield starts[:np.searchsorted(-sizes, -t)] + t

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' values for each text; 0 without lines."""
        total = np.bincount(self.texts, self.weights * values, len(self.sizes))
        return total / np.maximum(1, np.bincount(self.texts, self.weights, len(self.sizes)))


@dataclass
class LineModel:
    """Weights of features (for good), transitions between labels, and the fit to document labels."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: P(good) of each line, and the expected number of each transition."""
        score = np.zeros((len(lines.features), 2))
        score[:, 1] = lines.features @ self.weights
        steps = list(lines.steps())
        ahead, back = score.copy(), np.zeros_like(score)
        for last, at in zip(steps, steps[1:]):
            ahead[at] += np.logaddexp(*np.moveaxis(ahead[last[:len(at)], :, None] + self.moves, 1, 0))
        expected = np.zeros((2, 2))
        for last, at in reversed(list(zip(steps, steps[1:]))):
            last = last[:len(at)]
            onward = score[at] + back[at]
            back[last] = np.logaddexp(*np.moveaxis(self.moves + onward[:, None, :], 2, 0))
            joint = ahead[last, :, None] + self.moves + onward[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = ahead + back
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), expected

    def score(self, lines: Lines) -> np.ndarray:
        """For each text the probability of label 1.  A text without lines scores 0."""
        good = lines.mean(self.marginals(lines)[0])
        return np.where(lines.sizes > 0, 1 / (1 + np.exp(-(self.slope * good + self.offset))), 0.0)


def climb(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Follow a gradient upwards with step sizes adapted to each parameter (Adam)."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return at


def train(texts: list[str], labels: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> LineModel:
    """Fit the line model to texts with labels 0 and 1; both classes count alike."""
    lines = Lines(texts)
    labels = np.asarray(labels, float)
    if not len(labels):
        return LineModel(np.zeros(4 * FEATURES + 1), np.zeros((2, 2)), 0.0)
    share = np.clip(labels.mean(), 0.01, 0.99)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    of_line = balance[lines.texts] * lines.weights / max(1, lines.weights.sum()) * len(lines.weights)
    x, total = lines.features, max(1, len(lines.features))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))

    truth = labels[lines.texts]
    for _ in range(2):  # from the documents' labels, then from the lines that look bad
        weights = climb(lambda w: x.T @ (of_line * (truth - sigmoid(x @ w))) / total - penalty * w,
                        np.zeros(x.shape[1]), steps)
        truth = np.maximum(labels[lines.texts], x @ weights > 0).astype(float)

    pairs = np.zeros((2, 2))
    steps_ = list(lines.steps())
    for last, at in zip(steps_, steps_[1:]):
        np.add.at(pairs, (truth[last[:len(at)]].astype(int), truth[at].astype(int)), 1)

    def gradient(p):
        good, expected = LineModel(p[:-4], p[-4:].reshape(2, 2)).marginals(lines)
        return np.r_[x.T @ (truth - good), (pairs - expected).ravel()] / total - penalty * p
    fitted = climb(gradient, np.r_[weights, np.zeros(4)], steps)
    model = LineModel(fitted[:-4], fitted[-4:].reshape(2, 2))

    good = lines.mean(model.marginals(lines)[0])
    z = np.c_[good, np.ones(len(good))]
    model.slope, model.offset = map(float, climb(
        lambda w: z.T @ (balance * (labels - sigmoid(z @ w))) / len(z), np.zeros(2), 3000))
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 500, most_chars: int = 50_000) -> LineModel:
    """Train on at most ``per_class`` documents of each label, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with a null are
    left out).  Longer texts than ``most_chars`` are not trained on, so the
    sample fits the driver.  Without labels every text scores one half.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    order = F.xxhash64("doc_id")
    chosen = known.limit(0)
    for label in (0, 1):
        chosen = chosen.union(known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(per_class))
    sample = (docs.select("doc_id", "text").where(F.length("text") <= most_chars)
                  .join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id").toPandas())
    return train(sample["text"].tolist(), sample["quality"].to_numpy())


def with_score(docs: DataFrame, model: LineModel, name: str = "score") -> DataFrame:
    """Add each document's probability of good quality, from its whole text.

    A text that is null or has no line but blank ones scores 0.  All rows and
    other columns stay.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(Lines(texts.tolist())))

    return docs.withColumn(name, score("text"))
