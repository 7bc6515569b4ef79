"""Removal of long passages that occur twice or more in the corpus.

Sorting all suffixes of a corpus needs all of it in one place.  Here every
stretch of 200 bytes has an anchor, the smallest hash of 32 bytes in it, so equal
stretches have equal anchors, and only texts around an anchor that occurs again
need to meet.  Where those texts are equal as a whole, their hashes say so.  The
others are gathered in blocks of bounded size, and each block gets a suffix array
by two-stage sorting: suffixes smaller than their successors are sorted, and one
scan over the buckets of first bytes puts the rest in order.  Neighbours with a
common prefix of 200 bytes are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, store, whole_text

LENGTH = 200
GRAM = 32
BLOCK_BYTES = 500_000     # bytes in one suffix array, on average


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first start, last start): the stretches of ``length`` bytes by
    their anchor.  Every start belongs to one anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    grams = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[width:]
        grams ^= grams >> np.uint64(29)
        width *= 2
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # The smallest hash, and the first place of it, in each stretch.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, length - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]].view(np.int64), first, np.append(first[1:], len(at)) - 1


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of the suffixes of ``text`` in the order of their first
    ``depth`` bytes, by two-stage sorting."""
    n = len(text)
    # A suffix rises if its first other byte is greater than its own.
    change = np.sign(np.diff(text.astype(np.int16), append=-1))
    after = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    rising = change[after] > 0
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    starts = np.flatnonzero(rising)
    prefixes = np.lib.stride_tricks.as_strided(padded, (n, depth), (1, 1))[starts]
    starts = starts[np.argsort(np.ascontiguousarray(prefixes).view(f"S{depth}").ravel(), kind="stable")]
    sorted_ = np.split(starts, np.searchsorted(text[starts], np.arange(1, 256)))
    # From the least bucket on, each sorted suffix places the one before it.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        falling = waiting[byte]
        last = np.concatenate(falling) if falling else np.zeros(0, np.int64)
        falling = [last]
        while len(last):
            last = last[last > 0] - 1
            last = last[text[last] == byte]
            falling.append(last)
        bucket = np.concatenate([*falling, sorted_[byte]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        first = text[before]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def same_prefix(text: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``depth`` bytes with
    the one before it."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + depth, 8), (1, 1))
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    equal = np.arange(1, len(order))
    for at in [*range(0, depth - 8, 8), depth - 8]:
        equal = equal[words[order[equal] + at] == words[order[equal - 1] + at]]
    out = np.zeros(len(order), bool)
    out[equal] = True
    return out


def repeated_starts(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each part, the starts of the stretches that occur again in any."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(x) for x in parts])
    ends = np.cumsum(sizes)
    order = suffix_array(text, length)
    # A stretch may not run over the end of its part.
    part = np.searchsorted(ends, order, side="right")
    group = np.cumsum(~same_prefix(text, order, length))
    whole = order + length <= ends[part]
    order, group = order[whole], group[whole]
    again = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
    found = np.sort(order[again])
    return [x - (e - s) for x, s, e in zip(np.split(found, np.searchsorted(found, ends[:-1])), sizes, ends)]


def _stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, key, first, size, content): the text that the stretches of each
    anchor cover, by place and hash."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, columns, hashes = [], [], []
            for i, text in enumerate(batch.column(1)):
                data = text.as_py().encode()
                key, first, last = anchors(data)
                rows.append(np.full(len(key), i))
                columns.append((key, first, last + LENGTH - first))
                hashes += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
            key, first, size = (np.concatenate([c[k] for c in columns]) for k in range(3))
            return pa.record_batch(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(key), pa.array(first.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                ["doc_id", "key", "first", "size", "content"])
        return step

    return map_slices(docs, make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "key long, first int, size int, content long")


def _partly_repeated(opened: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, from, to) of the repeats in texts that aren't equal as a whole."""
    per_key = opened.groupBy("key").agg(F.sum("size").alias("bytes"))
    total = opened.agg(F.sum("size")).first()[0] or 0
    parts = F.floor(1 + F.col("bytes") / (4 * BLOCK_BYTES)).cast("int")
    own = F.pmod(F.col("content"), F.col("parts")).cast("int")
    # Few anchors need more than one block; then each two of theirs meet.
    blocks = (opened.join(per_key.withColumn("parts", parts), "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("block", F.when(F.col("parts") > 1, F.col("key"))
                          .otherwise(F.pmod("key", F.lit(1 + total // BLOCK_BYTES))))
              .select("block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "doc_id", "first", "size", "n"))
    cut = (blocks.join(docs, "doc_id")
           .select("block", "i", "j", "doc_id", "first", "n",
                   F.expr("substring(cast(text as binary), first + 1, size)").alias("data")))

    def compare(table: pa.Table) -> pa.Table:
        found = repeated_starts(table["data"].to_pylist())
        rows, begin, end = [], [], []
        for i, (starts, first, n) in enumerate(zip(found, table["first"].to_pylist(), table["n"].to_pylist())):
            if n == 1 and len(starts):
                cuts = np.flatnonzero(np.diff(starts) > LENGTH)
                begin += (first + starts[np.append(0, cuts + 1)]).tolist()
                end += (first + starts[np.append(cuts, len(starts) - 1)] + LENGTH).tolist()
                rows += [i] * (len(cuts) + 1)
        return pa.table({"doc_id": table["doc_id"].take(pa.array(rows, pa.int64())),
                         "from": pa.array(begin, pa.int32()), "to": pa.array(end, pa.int32())})

    return cut.groupBy("block", "i", "j").applyInArrow(
        compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, from int, to int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of the documents with bytes in repeated stretches of
    200 bytes; ``spans`` holds (from, to) in bytes, ordered, maybe overlapping."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    found = store(_stretches(texts), "stretches")
    keys = found.groupBy("key").agg(F.count("*").alias("all")).where("all > 1").select("key")
    found = store(found.join(keys, "key"), "repeated-stretches")
    again = store(found.groupBy("key", "content")
                  .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "size")).alias("x"))
                  .select("key", "content", "n", "x.*"), "repeated-anchors")
    whole = (found.join(again.where("n > 1").select("key", "content"), ["key", "content"], "left_semi")
             .select("doc_id", F.col("first").alias("from"), (F.col("first") + F.col("size")).alias("to")))
    single = again.where("n = 1").select("key").distinct()
    several = again.groupBy("key").count().where("count > 1").select("key")
    opened = store(again.join(single, "key", "left_semi").join(several, "key", "left_semi"), "open-anchors")
    spans = whole.unionByName(_partly_repeated(opened, texts))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document, where
    ``kept`` holds the bytes left of its text.

    Every byte that a stretch of 200 bytes covers which also starts elsewhere,
    in the same document or another, is removed; no copy is spared.  Missing,
    empty and shorter texts lose nothing.  Ids are taken to be unique.
    """
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, at, runs = text.as_py().encode(), [], 0, 0
                for span in spans.as_py() or ():
                    if span["from"] > at or not runs:
                        kept.append(data[at:span["from"]])
                        runs += 1
                    at = max(at, span["to"])
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), runs, kept))
            sizes = [pa.array([x[k] for x in out], pa.int64()) for k in range(3)]
            return pa.record_batch([batch.column(0), *sizes, pa.array([x[3] for x in out], pa.binary())],
                                   ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return step

    texts = docs.select("doc_id", whole_text().alias("text"))
    return map_slices(texts.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", "spans"), make,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "n_bytes long, n_removed long, n_spans long, kept binary")
