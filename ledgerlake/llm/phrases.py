"""Phrases whose words occur together far more often than chance would have it.

Counts are gathered as stripes: each prefix keys a counter of the words that follow
it.  A task fills the stripes of a chunk of texts and sends each as one row; stripes
of one prefix are merged word by word.  Phrases grow level by level: a longer one can
only be frequent if both phrases inside it are, so every level but the first skips the
places that a bit filter of the level before rules out.  The filter has a fixed size;
where it errs, a few more places are counted.

A prefix that makes up much of all text has its stripe cut into parts by a hash of
the next word, as many as its share asks for, so no task merges a large share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import store, whole_text
from ledgerlake.session import ship_package

CHUNK_BYTES = 16_000_000      # text whose stripes a task fills at once
FILTER_BITS = 26              # log2 of the filter's size: 8 MB
PARTS = 4096                  # parts of a stripe that follows every word
RANKED_PARTS = 50             # parts of a language that are ranked on their own
WORD_BITS = 31
# Letters to lower case, ends of pieces to line feeds, tabs to blanks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0a\x0b\x0c\x0d\x09",
                         b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 10 + b" ")
STRIPES = "lang string, prefix string, part int, next array<string>, n array<long>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, texts), about ``CHUNK_BYTES`` of all languages together."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            held[lang].append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of each word, that of the piece it stands in, and all words."""
    pieces = pc.split_pattern(pa.array([b"\n".join(texts).translate(_PLAIN).decode()]), "\n").flatten()
    split = pc.split_pattern(pieces, " ")
    coded = split.flatten().dictionary_encode()
    piece = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
    known = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    word = coded.indices.to_numpy().astype(np.int64)
    kept = known[word]
    return word[kept], piece[kept], coded.dictionary


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def _places(parts: list[np.ndarray]) -> np.ndarray:
    """Places in the filter of phrases, from the hashes of their words."""
    code = reduce(lambda x, y: x * np.uint64(0x9E3779B97F4A7C15) + y, parts)
    return (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FILTER_BITS)


def _join(words: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*words, " ") if len(words) > 1 else words[0]


def _stripes(lang: str, texts: list[bytes], size: int, frequent: np.ndarray | None,
             shares: dict[str, int]) -> pa.RecordBatch:
    """The stripes of all phrases of ``size`` words in some texts."""
    word, piece, names = _words(texts)
    hashes = _hashes(names)
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    at = np.flatnonzero(piece[:len(piece) - size + 1] == piece[size - 1:]) if len(word) >= size else np.zeros(0, int)
    if frequent is not None:
        coded = (hashes ^ seed)[word]
        n = max(len(word) - size + 2, 0)
        places = _places([coded[i:n + i] for i in range(size - 1)])
        passed = (frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1
        at = at[(passed[at] & passed[at + 1]).astype(bool)]

    # Number the prefixes; ``first`` is a place where each one stands.
    prefix, first = np.zeros(len(at), np.int64), at[:1]
    for i in range(size - 1):
        _, found, prefix = np.unique(prefix << WORD_BITS | word[at + i], return_index=True, return_inverse=True)
        first = at[found]
    entries, n = np.unique(prefix << WORD_BITS | word[at + size - 1], return_counts=True)
    prefix, following = entries >> WORD_BITS, entries & ((1 << WORD_BITS) - 1)
    names_of = _join([names.take(pa.array(word[first + i])) for i in range(size - 1)]) if size > 1 \
        else pa.array([""] * len(first), pa.string())

    hot = pc.index_in(names_of, pa.array(list(shares), pa.string())).fill_null(len(shares)).to_numpy()
    parts = np.array([*shares.values(), 1])[hot][prefix] if len(entries) else np.zeros(0, int)
    part = (hashes[following] >> np.uint64(20)).astype(np.int64) % np.maximum(parts, 1)
    order = np.lexsort((part, prefix)) if (parts > 1).any() else np.arange(len(entries))
    prefix, part, following, n = prefix[order], part[order], following[order], n[order]
    starts = np.flatnonzero(np.diff(prefix * (PARTS + 1) + part, prepend=-1))
    offsets = pa.array(np.append(starts, len(prefix)), pa.int32())
    return pa.record_batch(
        [pa.array([lang] * len(starts), pa.string()), names_of.take(pa.array(prefix[starts])),
         pa.array(part[starts], pa.int32()), pa.ListArray.from_arrays(offsets, names.take(pa.array(following))),
         pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64()))], ["lang", "prefix", "part", "next", "n"])


def _filter_of(level: DataFrame, size: int) -> np.ndarray:
    """Bits of the phrases in a level; at most 2 ** (``FILTER_BITS`` - 6) rows reach
    the driver."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = _hashes(batch.column(0))
            words = _hashes(pc.split_pattern(batch.column(1), " ").flatten()).reshape(-1, size)
            yield pa.record_batch([pa.array(_places([words[:, i] ^ seeds for i in range(size)]).astype(np.int64))], ["at"])

    bits = (level.select("lang", "phrase").mapInArrow(locate, "at long")
            .groupBy(F.shiftright("at", 6).alias("slot"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[bits.column("slot").to_numpy()] = bits.column("bits").to_numpy()
    return out.view(np.uint8)


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> list[DataFrame]:
    """(lang, phrase, n) by number of words: all single words, and the longer
    phrases that occur at least ``min_count`` times."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    levels, filter_bits, shares = [], None, {"": PARTS}
    for size in range(1, max_words + 1):
        if levels:
            frequent = levels[-1].where(F.col("n") >= min_count)
            filter_bits = _filter_of(frequent, size - 1)
            total = levels[0].agg(F.sum("n")).first()[0] or 1
            # Shares add up to 1 at most, so these are 1,000 prefixes at most.
            hot = frequent.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") * 1000 > total).collect()
            shares = {r["phrase"]: 1 + PARTS * r["n"] // total for r in hot}
        known = spark.sparkContext.broadcast((filter_bits, shares))

        def fill(batches: Iterator[pa.RecordBatch], size: int = size, known=known) -> Iterator[pa.RecordBatch]:
            for lang, chunk in _chunks(batches):
                yield _stripes(lang, chunk, size, *known.value)

        merged = (texts.mapInArrow(fill, STRIPES).repartition("lang", "prefix", "part")
                  .select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "n")))
                  .groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n")))
        phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
        levels.append(store(merged.where(F.col("n") >= (min_count if size > 1 else 1))
                            .select("lang", phrase.alias("phrase"), "n"), f"phrases-{size}"))
        known.destroy()
    return levels


def _parts(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000,
                 subsumed_percent: int = 50) -> DataFrame:
    """The phrases of each language that hold together best.

    Returns (lang, rank, phrase, a, l, r, n, score).  A phrase of two to ``max_words``
    words occurs ``a`` times, its first and second half ``l`` and ``r`` times, in a
    language of ``n`` words; ``score`` is a * a / (l * r) in millionths, for the cut
    where that is least.  Phrases that a longer one with at least
    ``subsumed_percent`` of their count contains are left out.

    Rows without a language count as ``und``, missing texts as empty; repeated rows
    count each.  Equal scores are ranked by count, then by the phrase's bytes.
    """
    levels = count_phrases(docs, max_words, min_count)
    counts = reduce(DataFrame.unionByName, levels).where(F.col("n") >= min_count)
    phrases = reduce(DataFrame.unionByName, levels[1:])
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))

    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(
                F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _parts(F.col("w"), F.lit(1), F.col("cut")).alias("left"),
                    _parts(F.col("w"), F.col("cut") + 1, F.size("w")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (f"cast({x} as decimal(15,0))" for x in "alr")
    score = F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.*"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: _parts(words, i, k))))
    longest = (phrases.where(size > 2).select("lang", "n", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = (scored.join(longest, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("a"))))
    totals = levels[0].groupBy("lang").agg(F.sum("n").alias("n"))
    # The best of each of many parts first, so that no task ranks a whole language.
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)), F.lit(0)):
        order = Window.partitionBy("lang", "part").orderBy(F.desc("score"), F.desc("a"), "phrase")
        alone = alone.withColumn("part", part).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (alone.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
