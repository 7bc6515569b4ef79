"""Token counts and token ids of whole texts.

Counting looks words up in two tiers inside the tasks, so no word is ever
shuffled.  The first tier is a compact table of the corpus's frequent words
and their token counts, found by a mergeable sketch over all documents and
broadcast (at most ``FREQUENT_WORDS`` entries).  Words it lacks are encoded
once per worker and kept in that worker's bounded cache.  A tokenizer that
treats white space as a separator gives a text the sum of its words' counts,
so both tiers are exact.

Encoding to ids uses the same kind of cache for a byte-level vocabulary,
where a word carries its leading space.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, whole_text

FREQUENT_WORDS = 10_000
SKETCH_PARTS = 200
CACHE_WORDS = 600_000

# The pre-token pattern of byte-level vocabularies.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                      r"""|\s+(?!\S)|\s+""")
# A space followed by white space: words may not be cut there.
_SPACE_RUN = re.compile(r" (?:\s|$)")


@cache
def _load_tokenizer(path: str):
    """Function from a list of texts to their token counts."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class _WordCounts(dict):
    """Token counts by word; a missing word is encoded and kept."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        super().__init__({"": 0})
        self.count = count

    def __missing__(self, word: str) -> int:
        n = self.count([word])[0]
        if len(self) < CACHE_WORDS and len(word) < 64:
            self[word] = n
        return n


@cache
def _word_counts(path: str) -> _WordCounts:
    """This worker's cache; it outlives a task."""
    return _WordCounts(_load_tokenizer(path))


def frequent_words(docs: DataFrame, k: int = FREQUENT_WORDS) -> list[str]:
    """About the ``k`` most frequent words of all documents, by a sketch that
    tasks fill and Spark merges (its size does not grow with the corpus)."""
    words = docs.select(F.explode(F.split(F.translate(whole_text(), "\n\t\r", "   "), " ")).alias("w"))
    # Merged in two levels, so that no task gathers the sketches of all others.
    parts = (words.where("w != ''").withColumn("part", F.spark_partition_id() % SKETCH_PARTS)
             .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(w, {4 * k})").alias("sketch")))
    # Grouped by a constant, no row means no sketch; an ungrouped merge of none fails.
    top = (parts.withColumn("all", F.lit("all")).groupBy("all")
           .agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).first())
    return [x["item"] for x in top["top"] if len(x["item"]) < 64] if top else []


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    ``tokenizer`` is the path of a vocabulary whose words are separated by
    white space (``.json``), or of a sentence-piece model (``.model``, encoded
    whole).  Missing and empty texts have 0 bytes and 0 tokens; repeated rows
    are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    by_word = tokenizer.endswith(".json")
    frequent = {}
    if by_word:
        words = frequent_words(docs)
        frequent = dict(zip(words, _load_tokenizer(tokenizer)(words) if words else []))
    shared = spark.sparkContext.broadcast(frequent)

    def make():
        if not by_word:
            count = _load_tokenizer(tokenizer)
            return lambda b: _counted(b, count(b.column(1).to_pylist()), limit)
        cached = _word_counts(tokenizer)
        cached.update(shared.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lookup = cached.__getitem__
            texts = batch.column(1).to_pylist()
            return _counted(batch, [
                sum(map(lookup, t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))
                for t in texts], limit)
        return step

    return map_slices(docs.select("doc_id", whole_text().alias("text")), make,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "n_bytes long, n_tokens long, over_limit boolean")


def _counted(batch: pa.RecordBatch, counts: list[int], limit: int) -> pa.RecordBatch:
    import pyarrow.compute as pc

    n = pa.array(counts, pa.int64())
    return pa.record_batch([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), n,
                            pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])


class ByteLevelEncoder(dict):
    """Little-endian unsigned 32-bit token ids of texts, by cached words.

    ``ranks`` is a rank file of a byte-level vocabulary; ``special`` maps
    strings with an id of their own to it.
    """

    def __init__(self, ranks: str, special: dict[str, int]):
        import tiktoken

        super().__init__()
        with open(ranks, "rb") as f:
            table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.special = special
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN,
                                          mergeable_ranks=table, special_tokens=special)

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # A mark after a letter is a token run of its own.
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.whole(word)
        if len(self) < CACHE_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "\0" in text or _SPACE_RUN.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        # Cut before each space, which belongs to the word after it.
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


@cache
def byte_level_encoder(ranks: str, special: tuple[tuple[str, int], ...]) -> ByteLevelEncoder:
    """This worker's encoder; its cache outlives a task."""
    return ByteLevelEncoder(ranks, dict(special))
