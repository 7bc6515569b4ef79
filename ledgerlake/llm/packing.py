"""Best-fit packing of token pieces into training sequences.

How many pieces there are of each length is all that decides how to pack, and
that histogram has at most ``capacity`` entries however large the corpus is.
Its configuration linear program (how often to use each combination of
lengths that fits a sequence) is solved by multiplicative weights: lengths
still to be covered gain weight, a knapsack dynamic program finds the
combinations of the greatest weight, and these are used a little more often.
Rounding down uses every combination a whole number of times; best fit places
what remains.  Spark then gives each piece its place by a join on its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, store, whole_text
from ledgerlake.llm.tokens import byte_level_encoder

ROUNDS = 300           # rounds of multiplicative weights
STEP = 0.15            # share of its demand by which one round covers a length
RANK_ROWS = 50_000     # pieces ranked together in one window, on average

Pattern = tuple[int, ...]


def encode_pieces(docs: DataFrame, ranks: str, special: dict[str, int], end_id: int,
                  capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, token_ids) of every document.

    A document's ids are those of its whole text, then ``end_id``, so a
    missing or empty text has one.  Longer documents than ``capacity`` are cut
    into pieces of that length, the first of which may be shorter.
    ``token_ids`` holds little-endian unsigned 32-bit ids.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = tuple(special.items())

    def make():
        encoder = byte_level_encoder(ranks, names)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, piece, start, ids = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                encoded = encoder.encode(text.as_py()) + end
                n = len(encoded) // 4
                cuts = [0, *range(n % capacity or capacity, n, capacity), n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    ids.append(encoded[4 * a:4 * b])
            return pa.record_batch(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "token_ids"])
        return step

    return map_slices(docs.select("doc_id", whole_text().alias("text")), make,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, "
                      "start long, length long, token_ids binary")


def _knapsack(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest weight that fits each room up to ``capacity``, and the index
    of the length taken last there (-1: none)."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if k := fits[room]:
            gain = weights[:k] + value[room - lengths[:k]]
            best = int(gain.argmax())
            if gain[best] > value[room - 1]:
                value[room], taken[room] = gain[best], best
                continue
        value[room] = value[room - 1]
    return value, taken


def _combination(lengths: np.ndarray, taken: np.ndarray, first: int, capacity: int) -> Pattern:
    """The best combination that holds the length of index ``first``."""
    out, room = [int(lengths[first])], capacity - int(lengths[first])
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            out.append(int(lengths[taken[room]]))
            room -= out[-1]
    return tuple(sorted(out, reverse=True))


def fractional_patterns(counts: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """A solution of the configuration linear program: how often to use each
    combination of lengths, in fractions."""
    lengths = np.array(sorted(n for n in counts if n <= capacity and counts[n]), int)
    use: dict[Pattern, float] = {}
    if not len(lengths):
        return use
    demand = np.array([counts[n] for n in lengths], float)
    at = {int(n): i for i, n in enumerate(lengths)}
    covered = np.zeros(len(lengths))
    for _ in range(ROUNDS):
        open_ = covered < demand * (1 - 1e-9)
        if not open_.any():
            break
        weights = np.where(open_, lengths * np.exp(-0.05 * covered / demand), 0.0)
        value, taken = _knapsack(lengths, weights, capacity)
        worth = np.where(open_, weights + value[capacity - lengths], 0.0)
        touched: set[int] = set()
        for i in np.argsort(-worth, kind="stable"):
            if worth[i] < 0.98 * worth.max():
                break
            if i in touched:
                continue
            pattern = _combination(lengths, taken, int(i), capacity)
            parts = {at[n]: pattern.count(n) for n in set(pattern)}
            if touched & parts.keys():
                continue
            touched |= parts.keys()
            times = min(min(STEP * demand[j], demand[j] - covered[j]) / k if open_[j] else 0.0
                        for j, k in parts.items())
            if times > 0:
                use[pattern] = use.get(pattern, 0.0) + times
                for j, k in parts.items():
                    covered[j] += k * times
    return use


def whole_patterns(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Combinations of lengths and how often to use each, so that together
    they hold exactly the given pieces."""
    left = {n: c for n, c in counts.items() if c}
    out: list[tuple[Pattern, int]] = []
    for pattern, times in sorted(fractional_patterns(left, capacity).items(), key=lambda x: -x[1]):
        times = min(int(times + 0.5), *(left[n] // pattern.count(n) for n in set(pattern)))
        if times > 0:
            out.append((pattern, times))
            for n in pattern:
                left[n] -= times
    # Best fit, longest first, over groups of equally filled sequences.
    rooms: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for n in sorted(left, reverse=True):
        more, room = left[n], n
        while more and room <= capacity:
            if not rooms[room]:
                room += 1
                continue
            pattern, times = rooms[room].pop()
            used = min(times, more)
            if times > used:
                rooms[room].append((pattern, times - used))
            rooms[room - n].append(((*pattern, n), used))
            more -= used
            room = n if room - n >= n else room
        each = capacity // n
        if more // each:
            rooms[capacity - each * n].append(((n,) * each, more // each))
        if more % each:
            rooms[capacity - more % each * n].append(((n,) * (more % each), 1))
    return out + [x for room in rooms for x in room]


def pack(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length``
    of 1 to ``capacity``.

    ``pieces`` is read several times, so it should be a stored table; ``keys``
    name its rows.  Equal rows take different places.  An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    reached = dict.fromkeys(counts, 0)
    for pattern, times in whole_patterns(counts, capacity):
        offset = 0
        for n in dict.fromkeys(pattern):
            each = pattern.count(n)
            slots.append((n, reached[n], reached[n] + each * times, each, sequence, offset))
            reached[n] += each * times
            offset += each * n
        sequence += times
    # Pieces of one length may be a large part of all, so ranks are counted in
    # parts whose number follows the number of pieces.
    parts = 1 + sum(counts.values()) // RANK_ROWS
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    base = (parted.groupBy("length", "_part").agg(F.count("*").alias("_n"))
            .withColumn("_base", F.sum("_n").over(
                Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
            .select("length", "_part", F.coalesce("_base", F.lit(0)).alias("_base")))
    ranked = (parted.withColumn("_row", F.row_number().over(
                  Window.partitionBy("length", "_part").orderBy(*keys)))
              .join(base, ["length", "_part"])
              .withColumn("_rank", F.col("_base") + F.col("_row") - 1))
    # One row for each length of a combination: bounded by ROUNDS and capacity.
    places = spark.createDataFrame(
        slots, "length long, _from long, _to long, _each long, _sequence long, _offset long")
    inside = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(places), "length")
            .where("_rank >= _from and _rank < _to")
            .withColumn("sequence_id", (F.col("_sequence") + F.floor(inside / F.col("_each"))).cast("long"))
            .withColumn("offset", F.col("_offset") + inside % F.col("_each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset):
    the place of every piece, and a checksum of its ids by which a later
    writer of the sequences can prove them.  ``folder`` holds the vocabulary
    (default: the variable TOKENIZER_DIR).
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = encode_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256},
                           end_id, capacity)
    digest = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(store(digest, "pieces"), capacity)
