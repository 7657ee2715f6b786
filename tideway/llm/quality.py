"""Document quality: a generalised additive model with pairwise interactions.

A text is described by a few shares and ratios, each cut into bins. The model is one table of
scores for each feature and for each chosen pair of features; a document's score is the sum of the
table entries of its bins, turned into a probability. Tables are learned by boosting in cycles: in
turn each feature gets a shallow tree over its own bins, fitted to what all tables together still
get wrong, so that no feature takes over what another explains.

Only fitting gathers rows: at most ``FITTED_ROWS`` labelled documents, chosen by a hash of their id,
as numbers and not as texts. Features and scores are computed for every whole text.

Defined results: null and empty texts get the score of a text without words; without any label, all
scores are 0.5; labels that are null or contradict each other within an id are used as they are;
repeated documents are scored each.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.batches import small_batches

FITTED_ROWS = 20_000
BINS = 48
CYCLES = 150
PAIRS = 6
PAIR_CYCLES = 60
LEARNING_RATE = 0.15
GOOD_FROM = 0.3

FEATURES = ("log_bytes", "upper", "digit", "mark", "symbol", "beyond_ascii", "word_bytes", "distinct_words", "words_again",
            "bare_words", "distinct_lines", "symbol_runs", "worst_part")

#: Kinds of bytes: 0 small letter, 1 capital, 2 digit, 3 white space, 4 punctuation of prose, 5 other symbol, 6 beyond ASCII.
KINDS = np.full(256, 5, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:'\"?-()", b"", bytes(range(128, 256)))):
    KINDS[list(_bytes)] = _kind
PART_BYTES = 256


def describe(text: str | None) -> tuple[float, ...]:
    """The features of a text, in the order of ``FEATURES``."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    kinds = KINDS[data]
    n = max(1, len(data))
    share = np.bincount(kinds, minlength=7) / n
    words, lines = raw.split(), raw.split(b"\n")
    count = max(1, len(words))
    odd = (kinds == 5) | (kinds == 1)
    parts = np.add.reduceat(odd, np.arange(0, len(odd), PART_BYTES)) / PART_BYTES if len(odd) else np.zeros(1)
    return (np.log(n), share[1], share[2], share[4], share[5], share[6], len(data) / count, len(set(words)) / count,
            sum(map(eq, words, words[1:])) / count, sum(map(bytes.isalpha, words)) / count, len(set(lines)) / len(lines),
            float(((kinds[1:] == 5) & (data[1:] == data[:-1])).sum()) / n, float(parts.max()))


def features(text: Column) -> Column:
    """An array column of the features of each text."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts])

    return described(text)


class AdditiveModel:
    """Bin edges, a table for each feature and for each pair of features, and the common offset."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T] if len(values) else []
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.offset = float(np.log(rate / (1 - rate)))
        if len(values):
            self._fit(self.bins(values), labels)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="right") for e, column in zip(self.edges, values.T)]

    def _fit(self, bins: list[np.ndarray], labels: np.ndarray) -> None:
        total = np.full(len(labels), self.offset)
        for _ in range(CYCLES):
            for own, table in zip(bins, self.tables):
                step = shallow_tree(*self._errors(own, len(table), total, labels))
                table += LEARNING_RATE * step
                total += LEARNING_RATE * step[own]
        pairs = [(a, b) for a in range(len(bins)) for b in range(a)]
        grid = lambda a, b: (bins[a] * len(self.tables[b]) + bins[b], (len(self.tables[a]), len(self.tables[b])))

        def fitted(a: int, b: int) -> tuple[np.ndarray, float]:
            cells, shape = grid(a, b)
            errors, weights = self._errors(cells, shape[0] * shape[1], total, labels)
            return crossed_tree(errors.reshape(shape), weights.reshape(shape))

        chosen = sorted(pairs, key=lambda p: -fitted(*p)[1])[:PAIRS]
        self.pairs = {p: np.zeros(grid(*p)[1]) for p in chosen}
        for _ in range(PAIR_CYCLES):
            for pair, table in self.pairs.items():
                step = LEARNING_RATE * fitted(*pair)[0]
                table += step
                total += step[bins[pair[0]], bins[pair[1]]]

    @staticmethod
    def _errors(cells: np.ndarray, count: int, total: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each bin of the errors and of their weights (first and second derivatives)."""
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, count), np.bincount(cells, chance * (1 - chance), count)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(values), self.offset)
        if self.edges and len(values):
            bins = self.bins(values)
            for own, table in zip(bins, self.tables):
                total += table[own]
            for (a, b), table in self.pairs.items():
                total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def leaf(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return errors / (weights + 1.0)


def best_cut(errors: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what that gains."""
    if len(errors) < 2:
        return 0, 0.0
    left, right = (np.cumsum(x)[:-1] for x in (errors, weights))
    gains = left * leaf(left, right) + (errors.sum() - left) * leaf(errors.sum() - left, weights.sum() - right)
    at = int(gains.argmax())
    return at + 1, float(gains[at] - errors.sum() * leaf(errors.sum(), weights.sum()))


def shallow_tree(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A step for each bin: the bins cut in two, and each part once more."""
    step = np.zeros(len(errors))
    middle, _ = best_cut(errors, weights)
    for part in (slice(0, middle), slice(middle, None)):
        cut, _ = best_cut(errors[part], weights[part])
        for own in (slice(0, cut), slice(cut, None)):
            step[part][own] = leaf(errors[part][own].sum(), weights[part][own].sum())
    return step


def crossed_tree(errors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """A step for each pair of bins (one feature cut, then the other in each part), and its gain."""
    step, gain = np.zeros(errors.shape), 0.0
    middle, _ = best_cut(errors.sum(axis=1), weights.sum(axis=1))
    for part in (slice(0, middle), slice(middle, None)):
        own_errors, own_weights = errors[part].sum(axis=0), weights[part].sum(axis=0)
        cut, _ = best_cut(own_errors, own_weights)
        for own in (slice(0, cut), slice(cut, None)):
            e, w = own_errors[own].sum(), own_weights[own].sum()
            step[part, own] = leaf(e, w)
            gain += e * leaf(e, w)
    return step, gain


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never used for fitting: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_model(docs: DataFrame, labels: DataFrame, fitted_rows: int = FITTED_ROWS) -> AdditiveModel:
    """A model of the labels of at most ``fitted_rows`` documents that are not held out."""
    small_batches(docs.sparkSession)
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("double").alias("quality"))
    rows = (docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("id"), features(F.col("text")).alias("features"))
            .join(known, "id").orderBy(F.xxhash64("id"), "id", "quality").limit(fitted_rows).select("features", "quality").toPandas())
    return AdditiveModel(np.array(rows["features"].tolist()), rows["quality"].to_numpy(float))


def quality_score(spark: SparkSession, text: Column, model: AdditiveModel) -> Column:
    """The chance of label 1 for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.array([describe(t) for t in texts])))

    return scored(text)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
