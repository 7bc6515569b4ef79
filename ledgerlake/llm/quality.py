"""Quality rules judged together by an isolation forest.

Each document gets the statistics that quality rules are made of: words,
symbols, repeated lines, words in repeated passages and so on.  What counts is
by how much each leaves the range that good documents have.  An isolation
forest splits random statistics at random values; a document that few splits
set apart is unlike the others.  Two plain rules reject a document outright;
for the rest, the path length at which the forest rejects is calibrated on
labelled documents.  Forest and threshold are fitted on a bounded sample; every
document is then judged in one pass over the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, whole_text

FIT_ROWS = 20_000        # labelled documents used for fitting, at most
TREES, TREE_ROWS = 100, 256
RANGE_TAIL = 0.001       # share of good documents beyond each end of a range
GOOD_WEIGHT = 10         # a lost good document counts as so many kept bad ones
WINDOW = 8               # words in a repeated passage, at least
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = ascii_uppercase.encode()

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of ``WINDOW`` words that occur twice or more."""
    n = len(words)
    if n <= WINDOW:
        return 0
    # 64-bit hashes of runs of 1, 2, 4 and 8 words, each from the one before.
    runs = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    width = 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        runs = runs[:-width] * np.uint64(factor) + (runs[width:] ^ (runs[width:] >> np.uint64(31)))
        width *= 2
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(n + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int((np.cumsum(steps[:n]) > 0).sum())


def text_statistics(text: str) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts that are returned, and the statistics that the forest sees."""
    data = text.encode()
    words = data.split()  # bytes split at the six blanks of ASCII only
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    repeated = len(lines) - len(set(lines))
    passages = repeated_words(words)
    per_word = 1 / max(n, 1)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((n, chars, symbols, repeated, passages),
            (np.log1p(n), chars * per_word, symbols * per_word, repeated / max(len(lines), 1),
             passages * per_word, capitals / max(chars, 1), len(set(words)) * per_word))


@dataclass
class IsolationForest:
    """Trees as arrays: for each node the feature, the value to split at, the
    left child (the right one follows it) and, in leaves, the path length."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    path: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, seed: int = 0) -> IsolationForest:
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(min(TREE_ROWS, len(rows)), 2))))
        feature, value, left, path = np.zeros((4, TREES, 2 ** (depth + 1)))
        for t in range(TREES):
            part = rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)]
            used, open_ = 1, [(0, part, 0)]
            while open_:
                node, x, level = open_.pop()
                varied = np.flatnonzero(x.min(0) < x.max(0)) if len(x) > 1 and level < depth else ()
                if not len(varied):
                    path[t, node] = level + _usual_path(len(x))
                    left[t, node] = node
                    value[t, node] = np.inf
                    continue
                f = rng.choice(varied)
                at = rng.uniform(x[:, f].min(), x[:, f].max())
                feature[t, node], value[t, node], left[t, node] = f, at, used
                open_ += [(used, x[x[:, f] <= at], level + 1), (used + 1, x[x[:, f] > at], level + 1)]
                used += 2
        return cls(feature.astype(int), value, left.astype(int), path)

    def mean_path(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row: short for a row unlike the others."""
        tree, row = np.arange(TREES)[None, :], np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), TREES), int)
        for _ in range(int(np.log2(self.path.shape[1]))):
            node = self.left[tree, node] + (rows[row, self.feature[tree, node]] > self.value[tree, node])
        return self.path[tree, node].mean(1)


def _usual_path(n: int) -> float:
    """Mean path to a row in a random tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def _base_failed(n_words: np.ndarray, n_repeat: np.ndarray) -> np.ndarray:
    return (n_words < 20) | (100 * n_repeat > 30 * n_words)


def fit_forest(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, np.ndarray, np.ndarray, float] | None:
    """Forest, ranges of good documents and least accepted path length; None
    unless there are labelled rows of both kinds.  Rows that the plain rules
    reject are left out.

    ``labels`` has (doc_id, quality 0/1).  At most ``FIT_ROWS`` labelled
    documents are used, the first by a hash of their id.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            both = [text_statistics(x.as_py()) for x in batch.column(1)]
            counts = np.array([c for c, _ in both], np.int64).reshape(-1, 5)
            out = pa.record_batch([batch.column(0), pa.array([s for _, s in both], pa.list_(pa.float64()))],
                                  ["quality", "stats"])
            return out.filter(pa.array(~_base_failed(counts[:, 0], counts[:, 4])))
        return step

    fitted = map_slices(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
                        .select(F.col("quality").cast("int"), "text"), make,
                        "quality int, stats array<double>").collect()
    if not fitted:
        return None
    rows = sorted((r["stats"], r["quality"]) for r in fitted)
    stats, good = np.array([x for x, _ in rows]), np.array([y == 1 for _, y in rows])
    if good.all() or not good.any():
        return None
    low, high = np.quantile(stats[good], [RANGE_TAIL, 1 - RANGE_TAIL], axis=0)
    beyond = _beyond(stats, low, high)
    forest = IsolationForest.fit(beyond)
    paths = forest.mean_path(beyond)
    limits = np.unique(paths)
    lost, caught = (np.searchsorted(np.sort(paths[x]), limits) / x.sum() for x in (good, ~good))
    return forest, low, high, float(limits[np.argmax(caught - GOOD_WEIGHT * lost)])


def _beyond(stats: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.maximum(stats - high, 0) + np.maximum(low - stats, 0)) / (high - low + 0.05)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, path).  Words are separated by the
    blanks of ASCII.  A document fails at once with fewer than 20 words, so
    also when empty or missing, or with over 30 % of its words in passages
    that it repeats.  Without labelled rows of both kinds the
    forest rejects nothing.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(fit_forest(docs, labels))

    def make():
        model = fitted.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            both = [text_statistics(x.as_py()) for x in batch.column(1)]
            counts = np.array([c for c, _ in both], np.int64).reshape(-1, 5)
            failed = _base_failed(counts[:, 0], counts[:, 4])
            path, kept = np.zeros(len(both)), ~failed
            if model and both:
                forest, low, high, least = model
                path = forest.mean_path(_beyond(np.array([s for _, s in both]), low, high))
                kept &= path >= least
            return pa.record_batch([batch.column(0), *map(pa.array, (*counts.T, failed, kept, path))],
                                   ["doc_id", *(x.split()[0] for x in STATS.split(", ")),
                                    "base_failed", "kept", "path"])
        return step

    return map_slices(docs.select("doc_id", whole_text().alias("text")), make,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {STATS}, "
                      "base_failed boolean, kept boolean, path double")
