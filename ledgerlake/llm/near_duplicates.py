"""Near-duplicate documents by bottom-k sketches.

A document is the set of its runs of five words, hashed by one function; the
smallest hashes of the set are its sketch.  Documents with equal sets form a
class, and one of each class goes on.  Inverted lists of the sketches' values
name the documents that may be alike; as similar documents share about as much
of their sketches as of their sets, a document is only entered under the rarest
of its values, enough of them to meet every partner.

Lists that begin with the same document make one group, so the many lists of a
family of copies are compared once.  A group is dealt out in blocks of bounded
size, every two of which meet in one task.  There the union of two sketches
estimates how alike two documents are, and whole sets confirm it exactly.  Only
links that connect something new leave the task.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, store, whole_text
from ledgerlake.operators.graph import components

SHINGLE = 5
SKETCH = 32
MISSED = 1e-7             # chance that sketches of similar sets share too few values
PERCENT = 85
BLOCK = 1_000_000         # shingles in one block of a group, on average


def shared_values(percent: int) -> float:
    """The part of their values that the sketches of two sets share which are
    ``percent`` % alike, but for a chance of ``MISSED``.

    Each of the least values of both sets together is in both with that probability.
    """
    p, n = percent / 100, 0
    fewer = (1 - p) ** SKETCH
    while fewer < MISSED and n < SKETCH:
        n += 1
        fewer += comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
    return n / SKETCH


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words."""
    # Bytes are lower-cased and split as ASCII, whatever else they hold.
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        words, width = [b" ".join(words)], 1
    else:
        width = SHINGLE
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    runs = one[:n].copy()
    for i in range(1, width):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
        runs += one[i:n + i]
    runs ^= runs >> np.uint64(30)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(27)
    runs *= np.uint64(0x94D049BB133111EB)
    runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def _sets(docs: DataFrame, whole: bool) -> DataFrame:
    """(doc_id, n, set_key, sketch), or (doc_id, n, hashes) with whole sets."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle_set(x.as_py()) for x in batch.column(1)]
            sizes = pa.array(map(len, sets), pa.int64())
            if whole:
                return pa.record_batch([batch.column(0), sizes, pa.array([x.tobytes() for x in sets], pa.binary())],
                                       ["doc_id", "n", "hashes"])
            return pa.record_batch(
                [batch.column(0), sizes, pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                 pa.array([x[:SKETCH].view(np.int64) for x in sets], pa.list_(pa.int64()))],
                ["doc_id", "n", "set_key", "sketch"])
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", whole_text().alias("text")), make,
                      f"doc_id {kind}, n long, " + ("hashes binary" if whole else "set_key binary, sketch array<long>"))


def _postings(classes: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n): each document under its rarest values, as far as
    others have them too."""
    values = classes.select("doc_id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    size = F.size("sketch")
    # Values of one document only are its rarest and need no entry.
    entered = (size - F.floor(size * shared_values(percent)) + 1) - (size - F.size("common"))
    kept = (values.join(common, "value").groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("common")))
    return (classes.join(kept, "doc_id").where(entered > 0)
            .select("doc_id", "n", F.explode(F.slice("common", F.lit(1), entered)).alias("c"))
            .select("c.value", "doc_id", "n"))


def _blocks(postings: DataFrame) -> DataFrame:
    """(pivot, i, j, doc_id): the blocks i <= j of a group that meet in a task."""
    pivots = postings.groupBy("value").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    members = store(postings.join(pivots.where("pivot < last"), "value").select("pivot", "doc_id", "n").distinct(),
                    "groups")
    sizes = members.groupBy("pivot").agg(F.floor(1 + F.sum("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(sizes, "pivot").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id"))


def connecting_links(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links (a, b) of similar sets, without those that connect nothing new."""
    sizes = np.array([len(x) for x in sets])
    _, index = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(index, np.cumsum(sizes)[:-1])
    sketches = np.concatenate([x[:SKETCH] for x in parts])
    starts = np.cumsum([0, *(min(n, SKETCH) for n in sizes[:-1])])
    marked = np.zeros(len(index), bool)
    group, links = np.arange(len(ids)), []
    enough = np.floor(shared_values(percent) * np.minimum(sizes, SKETCH))
    for i, part in enumerate(parts[:-1]):
        marked[part] = True
        shared = np.add.reduceat(marked[sketches], starts)
        near = np.flatnonzero(
            (group != group[i]) & (np.arange(len(ids)) > i) & (shared >= enough)
            & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if len(near):
            both = np.add.reduceat(marked[np.concatenate([parts[k] for k in near])],
                                   np.cumsum([0, *sizes[near][:-1]]), dtype=np.int64)
            for k in near[100 * both >= percent * (sizes[near] + sizes[i] - both)]:
                if group[k] != group[i]:
                    group[group == group[k]] = group[i]
                    links.append((ids[i], ids[k]))
        marked[part] = False
    return links


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) of documents whose whole sets are at least ``percent`` % alike."""
    kind = sets.schema["doc_id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        found = connecting_links(table["doc_id"].to_pylist(),
                                 [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]], percent)
        column = table.schema.field("doc_id").type
        return pa.table({"a": pa.array([a for a, _ in found], column), "b": pa.array([b for _, b in found], column)})

    return blocks.join(sets, "doc_id").groupBy("pivot", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if their shingle sets are at least ``percent`` %
    alike (intersection to union); ``component_id`` is the smallest id that
    links reach, and only that document is ``kept``.  A text of fewer than five
    words is one shingle; a missing text or one without words has none and is
    linked with nothing.
    """
    every = store(_sets(docs, whole=False), "sketches")
    first = every.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = every.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    postings = store(_postings(classes, percent), "postings")
    sets = store(_sets(docs.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"), whole=True)
                 .dropDuplicates(["doc_id"]), "shingle-sets")

    group = (components(_links(_blocks(postings), sets, percent))
             .select(F.col("node").alias("first_id"), "component"))
    return (every.join(first, "set_key", "left")
            .join(group, "first_id", "left")
            .withColumn("component_id", F.coalesce(F.when(F.col("n") > 0, F.coalesce("component", "first_id")), "doc_id"))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))
