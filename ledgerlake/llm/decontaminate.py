"""Documents that hold passages of a test set, also edited ones.

The seeds of the search are runs of three words of a test item that are rare in the
corpus.  A first pass counts the documents that hold each run; everyday phrases are
then left out, so that a document meets only items it has something particular in
common with.  All other runs are looked up, as an edit breaks those around it and any
may be all that is left.  Around the seeds found, a Smith-Waterman alignment compares
the document with the item word by word; its score, as a share of the item's own,
tolerates changed, missing and added words.

Test items are handled in blocks of ``BLOCK_ITEMS``, each broadcast, so neither a
large test set nor a large corpus is ever shuffled by its words.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import repeat
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, whole_text

BLOCK_ITEMS = 20_000
RUN = 3
LEAST_SCORE = 0.5
# A run is an everyday phrase if more than this share of all documents has it, and it
# is this many times as frequent as the item's middle run (which the item itself has
# too): a test item that was copied often keeps its seeds.
COMMON, ABOVE_MIDDLE = 0.01, 10
MATCH, MISMATCH, GAP = 2, -1, -1
_BLANKS = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(_BLANKS).split()


class Items:
    """A block of test items as numbered words, and their runs of words."""

    def __init__(self, rows: list):
        self.vocabulary: dict[bytes, int] = {}
        self.ids = [r["item_id"] for r in rows]
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(r["text"])], np.int64)
                      for r in rows]
        self.choose_seeds({}, 0)

    def choose_seeds(self, n_docs_with: dict[int, int], n_docs: int) -> None:
        """Take the runs of each item that aren't everyday phrases as seeds."""
        self.where = defaultdict(list)
        for item, words in enumerate(self.words):
            runs = np.unique(self.runs(words)).tolist()
            found = np.array([n_docs_with.get(r, 0) for r in runs])
            limit = max(COMMON * n_docs, ABOVE_MIDDLE * (1 + np.median(found))) if runs else 0
            for run, n in zip(runs, found):
                if n <= limit:
                    self.where[run].append(item)
        self.seeds = np.array(sorted(self.where), np.int64)

    def runs(self, words: np.ndarray) -> np.ndarray:
        """A number for each run of words; -1 with a word no item has."""
        if len(words) < RUN:
            return np.zeros(0, np.int64)
        parts = [words[i:len(words) - RUN + 1 + i] for i in range(RUN)]
        code = reduce(lambda x, y: x * len(self.vocabulary) + y, parts)
        return np.where(np.min(parts, axis=0) < 0, -1, code)

    def read(self, text: str) -> np.ndarray:
        found = words_of(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of runs that an item has, and the runs."""
        runs = self.runs(words)
        at = np.flatnonzero(runs >= 0)
        if len(at) and len(self.seeds):
            place = np.minimum(np.searchsorted(self.seeds, runs[at]), len(self.seeds) - 1)
            at = at[self.seeds[place] == runs[at]]
        return at, runs[at]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score as a share of the item's own, and the position
    after the last word of the best alignment."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


def _compare(items: Items, words: np.ndarray) -> list[tuple]:
    """(item, score, first word, last word) of the items found in a text."""
    present = np.zeros(len(items.vocabulary) + 1, bool)     # the last place is for words no item has
    places = defaultdict(list)
    for at, run in zip(*(x.tolist() for x in items.hits(words))):
        for item in items.where[run]:
            places[item].append(at)
    found = []
    for item, at in places.items():
        own, best = items.words[item], (0.0, 0, 0)
        for near in np.split(np.array(at), np.flatnonzero(np.diff(at) > len(own)) + 1):
            first = max(int(near[0]) - len(own), 0)
            passage = words[first:int(near[-1]) + RUN + len(own)]
            present[passage] = True
            most = np.count_nonzero(present[own]) / len(own)    # the score if all shared words align
            present[passage] = False
            if most >= LEAST_SCORE:
                score, end = align(own, passage)
                best = max(best, (score, first + end, int(near[0])))
        if best[0] >= LEAST_SCORE:
            found.append((items.ids[item], best[0], max(best[1] - len(own), 0), best[1]))
    return found


def find_test_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of every document that
    holds at least half of a test item, by alignment score, and three of its
    words in a row.

    ``benchmark`` has (item_id, text).  Items of fewer than three words, and
    missing texts on either side, are never found; an item that occurs several
    times in a document gives one row, with its best place.  Texts that share an
    ``item_id`` are looked for each on its own.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    tests = benchmark.where("item_id is not null").select("item_id", whole_text().alias("text")).distinct()
    blocks = 1 + tests.count() // BLOCK_ITEMS
    parts = [_scan(texts, tests, F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def _documents_with_runs(texts: DataFrame, items: Items) -> dict[int, int]:
    """How many documents hold each run of the items.  Tasks add up their own rows
    first; at most the runs of one block of items reach the driver."""
    all_items = texts.sparkSession.sparkContext.broadcast(items)

    def count():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            block = all_items.value
            runs = [np.unique(block.hits(block.read(text.as_py()))[1]) for text in batch.column(0)]
            run, n = np.unique(np.concatenate(runs), return_counts=True)
            return pa.record_batch([pa.array(run, pa.int64()), pa.array(n, pa.int64())], ["run", "n"])
        return step

    counts = map_slices(texts.select("text"), count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return dict(counts.collect())


def _scan(texts: DataFrame, tests: DataFrame, chosen) -> DataFrame:
    context = texts.sparkSession.sparkContext
    items = Items(tests.where(chosen).collect())
    items.choose_seeds(_documents_with_runs(texts, items), texts.count())
    all_items = context.broadcast(items)
    doc, item = texts.schema["doc_id"].dataType.simpleString(), tests.schema["item_id"].dataType.simpleString()

    def scan():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            block = all_items.value
            rows = [(i, *x) for i, text in enumerate(batch.column(1)) for x in _compare(block, block.read(text.as_py()))]
            row, found, score, first, last = zip(*rows) if rows else [()] * 5
            return pa.record_batch(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(found, item_type), pa.array(score, pa.float64()),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                ["doc_id", "item_id", "score", "first_word", "last_word"])
        return step

    item_type = {"string": pa.string(), "int": pa.int32()}.get(item, pa.int64())
    return map_slices(texts, scan, f"doc_id {doc}, item_id {item}, score double, first_word int, last_word int")


def remove_test_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    return docs.join(find_test_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
