"""Ranked lexical search for many stated texts at once, over all documents.

The search is reversed: the few items to look for become an inverted index that every
task holds, and the documents stream through it.  A first pass counts the items' terms
in every document and over the corpus, which gives the weights; a second one scores
each document against all items that share a term.  A task keeps the best documents of
each item in a small heap, and the heaps of all tasks are merged in two steps.

Items are searched in blocks of bounded text, so that no index outgrows a task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, store, whole_text

BLOCK_BYTES = 8_000_000       # text of the items in one index, about
CELLS = 1_000_000             # scores (documents x items) that a task works out at once
MERGED = 200                  # heaps of tasks that are merged at once
# Letters to lower case; all but ASCII letters, digits and other scripts to blanks.
_PLAIN = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


class Index:
    """Which items hold a term, and how often.  The items of term ``t`` stand in
    ``items`` from ``starts[t]`` to ``starts[t + 1]``."""

    def __init__(self, rows: list):
        self.names = [r["item_id"] for r in rows]
        self.terms: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for item, r in enumerate(rows):
            for term, n in Counter(terms_of(r["text"])).items():
                if self.terms.setdefault(term, len(postings)) == len(postings):
                    postings.append([])
                postings[self.terms[term]].append((item, n))
        self.starts = np.cumsum([0, *map(len, postings)])
        self.items, self.repeats = np.array([x for p in postings for x in p], np.int64).reshape(-1, 2).T
        self.weights = np.zeros(len(postings), np.int64)

    def weigh(self, n_docs: int, found: dict[int, int]) -> None:
        """Set the weights from the number of documents, in all and by term."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1)))
                                 for t in range(len(self.weights))], np.int64)

    def scores(self, terms: list, counts: list, lengths: np.ndarray) -> np.ndarray:
        """Scores (documents x items).  ``lengths`` is how long the documents are
        in percent, weakened; it dampens repeats."""
        doc = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term, n = np.concatenate([*terms, []]).astype(np.int64), np.concatenate([*counts, []]).astype(np.int64)
        gain = self.weights[term] * (1_000_000_000 * n // (1000 * n + 8 * lengths[doc]))
        width = np.diff(self.starts)[term]
        place = np.arange(width.sum()) + np.repeat(self.starts[term] - np.cumsum(width) + width, width)
        out = np.zeros(len(terms) * len(self.names), np.int64)
        np.add.at(out, np.repeat(doc, width) * len(self.names) + self.items[place], np.repeat(gain, width) * self.repeats[place])
        return out.reshape(len(terms), len(self.names))


def _counted(docs: DataFrame, index) -> DataFrame:
    """(doc_id, n, terms, counts): a document's terms with repeats, and how often
    each term of the index occurs."""
    def make():
        number = index.value.terms.get

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [Counter(map(number, terms_of(text))) for text in batch.column(1).to_pylist()]
            lengths = pa.array([f.total() for f in found], pa.int64())
            for f in found:
                f.pop(None, None)
            return pa.record_batch(
                [batch.column(0), lengths, pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])
        return step

    return map_slices(docs, make, "doc_id long, n long, terms array<int>, counts array<int>")


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for a block of items."""
    context = docs.sparkSession.sparkContext
    index = Index(items.collect())
    terms_only = context.broadcast(index)
    counted = store(_counted(docs, terms_only), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    found = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    index.weigh(n_docs, found)
    weighted = context.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = weighted.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.names]
        least = np.ones(len(heaps), np.int64)          # the score that a document needs
        for batch in batches:
            step = max(CELLS // max(len(heaps), 1), 1)
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                ids, n = part.column(0).to_pylist(), part.column(1).to_numpy()
                lengths = 25 + 75 * n * n_docs // max(n_terms or 0, 1)
                scores = index.scores(part.column(2).to_pylist(), part.column(3).to_pylist(), lengths)
                for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    entry, heap = (int(scores[doc, item]), -ids[doc]), heaps[item]
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                least = np.array([h[0][0] if len(h) == top else 1 for h in heaps], np.int64)
        best = [(item, score, -doc) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*best) if best else [()] * 3, (pa.int32(), pa.int64(), pa.int64()))],
                              ["item", "score", "doc_id"])

    heaps = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(scan, "item int, score long, doc_id long")
    kind = items.schema["item_id"].dataType.simpleString()
    names = docs.sparkSession.createDataFrame(list(enumerate(index.names)), f"item int, item_id {kind}")
    best = _best(heaps.withColumn("heap", F.spark_partition_id() % MERGED), ["item", "heap"], top)
    return store(_best(best, ["item"], top).join(F.broadcast(names), "item"), "search")


def _best(heaps: DataFrame, by: list[str], top: int) -> DataFrame:
    rank = F.expr(f"row_number() over (partition by {', '.join(by)} order by score desc, doc_id)")
    return heaps.withColumn("rank", rank).where(F.col("rank") <= top)


def search_items(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for every item.

    ``items`` has (item_id, text), ``docs`` whole-number ids.  Scores are above 0, and
    equal ones are ranked by document.  Missing texts have no terms; rows without an
    id count towards the weights but are neither searched for nor found.  Different
    texts of one item are searched for as one; repeated documents are ranked each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    wanted = (items.where("item_id is not null").groupBy("item_id")
              .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")))
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    chosen = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = [_search(texts, wanted.where(chosen == i), top) for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts).select("item_id", "rank", "doc_id", "score")
