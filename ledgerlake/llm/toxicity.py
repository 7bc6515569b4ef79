"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain ones, marks become blanks.  The
lexicon holds beginnings of words, learned from labelled documents as those
found far more often in toxic ones; each weighs its log odds.  One
Aho-Corasick automaton finds all of them in a text at once, together with
exception phrases, which take a harmless use's weight back: such a word with the one
after it, where clean documents have both as often as toxic ones.  The sum is
normalised by the text's length and turned into a probability that is fitted
on the same labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, store, whole_text

FIT_ROWS = 20_000          # labelled documents used for learning, at most
TERM_DOCS, TERM_SHARE = 4, 0.005  # toxic documents that a term needs, and their share
TERM_ODDS = 3.0            # log odds that a term needs
HARMLESS_DOCS = 3          # clean documents that an exception phrase needs
TOXIC_SCORE = 0.3

# Letters of other scripts that look like Latin ones, then digits and signs
# written for letters, each above the letter it stands for.
LOOK_ALIKES = ("аеорсухіјѕԁһӏкмтвнαοερνι" "013457@$",
               "aeopcyxijsdhlkmtbhaoepvi" "oieastas")
MARKS = "\n\t\r.,;:!?\"'()[]{}<>|/\\*#&%+=-_~`«»"

# Harmless phrases that begin with words which are insults elsewhere; more are learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid question")


def folded(text: Column) -> Column:
    """The folded text between two blanks."""
    return F.concat(F.lit(" "), F.translate(F.lower(text), MARKS + LOOK_ALIKES[0],
                                            " " * len(MARKS) + LOOK_ALIKES[1]), F.lit(" "))


def held_out() -> Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 0.0
    bias: float = -3.0


def _normalised(weight: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    return np.maximum(weight, 0) / np.log(n_chars + 20)


def _select(rows: list) -> dict[str, float]:
    """Terms by weight, from (term, toxic documents, odds): of a family of
    beginnings, the longest that still covers what the shortest covers."""
    found = {r["term"]: (r["toxic"], r["odds"]) for r in rows}
    longer = defaultdict(list)
    for term in found:
        longer[term[:-1]].append(term)
    out: dict[str, float] = {}
    begun: set[str] = set()    # beginnings of the terms in ``out``
    for term in sorted(found, key=lambda t: (len(t), t)):
        if term in begun or any(term[:n] in out for n in range(1, len(term))):
            continue
        covered = found[term][0]
        while wide := [t for t in longer[term] if found[t][0] >= 0.95 * covered]:
            term = wide[0]
        out[term] = round(float(found[term][1]), 3)
        begun.update(term[:n] for n in range(1, len(term) + 1))
    return out


def _automaton(weights: dict[str, float], exceptions: tuple[str, ...] = ()):
    """Finds beginnings of words, as (weight, length), and exceptions, which take back
    the weight of their first word."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term, weight in weights.items():
        automaton.add_word(f" {term}", (weight, len(term)))
    for phrase in exceptions:
        word = f"{phrase} ".split(" ")[0] + " "
        for term in (word[:n] for n in range(1, len(word) + 1)):
            if term in weights:
                automaton.add_word(f" {phrase} ", (-weights[term], len(phrase) + 1))
    automaton.make_automaton()
    return automaton


def _harmless(known: DataFrame, weights: dict[str, float], sizes: dict[int, int]) -> list[str]:
    """Phrases of a lexicon word and the one after it that speak for no toxic text."""
    shared = known.sparkSession.sparkContext.broadcast(weights)

    def make():
        automaton = _automaton(shared.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, phrases = [], []
            for i, text in enumerate(batch.column(0).to_pylist()):
                found = set()
                for end, (_, size) in automaton.iter(text) if len(automaton) else ():
                    start = end - size + 1
                    first = text.index(" ", start)
                    second = text.find(" ", first + 1)
                    if second > first + 1:
                        found.add(text[start:second])
                rows += [i] * len(found)
                phrases += found
            return pa.record_batch([batch.column(1).take(pa.array(rows, pa.int64())), pa.array(phrases, pa.string())],
                                   ["toxic", "phrase"])
        return step

    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    as_often = (clean + 0.5) / (sizes.get(0, 0) + 1) >= (toxic + 0.5) / (sizes[1] + 1)
    found = map_slices(known.select("text", "toxic"), make, "toxic int, phrase string")
    return [r["phrase"] for r in found.groupBy("phrase").agg(clean.alias("clean"), as_often.alias("as_often"))
            .where((F.col("clean") >= HARMLESS_DOCS) & F.col("as_often")).orderBy("phrase").collect()]


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms, weights and scale from labelled rows that aren't held out.

    ``labels`` has (doc_id, toxic 0/1).  At most ``FIT_ROWS`` rows are used,
    the first by a hash of their id.  Without toxic rows the lexicon is empty.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    known = (docs.select("doc_id", folded(whole_text()).alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("toxic", "text")
             .dropDuplicates())  # copies would pass for evidence
    known = store(known, "labelled")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Lexicon({})
    words = known.select("toxic", F.explode(F.array_distinct(F.split("text", " +"))).alias("w")).where("length(w) > 2")
    terms = words.select("toxic", F.explode(F.transform(
        F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.length("w") + 1, F.lit(12)))),
        lambda n: F.substring(F.concat("w", F.lit(" ")), F.lit(1), n))).alias("term"))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes.get(0, 0) + 1))
    rows = (terms.groupBy("term").agg(toxic.alias("toxic"), odds.alias("odds"))
            .where((F.col("toxic") >= max(TERM_DOCS, TERM_SHARE * sizes[1])) & (F.col("odds") >= TERM_ODDS))
            .orderBy(F.desc("toxic"), "term").collect())
    weights = _select(rows)
    lexicon = Lexicon(weights, tuple({*EXCEPTIONS, *_harmless(known, weights, sizes)}))
    seen = np.array([tuple(r) for r in _weigh(known.select("text", "toxic"), lexicon, "toxic int").collect()],
                    float).reshape(-1, 3)
    lexicon.slope, lexicon.bias = _fit_scale(_normalised(seen[:, 1], seen[:, 2]), seen[:, 0])
    return lexicon


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, by Newton steps with a small penalty."""
    w, rows = np.zeros(2), np.stack([x, np.ones(len(x))], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        grad = rows.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), grad)
    return float(max(w[0], 0)), float(w[1])


def _weigh(texts: DataFrame, lexicon: Lexicon, carried: str) -> DataFrame:
    """(carried column, weight of what the lexicon finds, length) of each
    folded ``text``; the carried column is the second of ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions))
    name = carried.split()[0]

    def make():
        automaton = _automaton(*shared.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(0).to_pylist()
            found = [sum(w for _, (w, _) in automaton.iter(t)) for t in texts] if len(automaton) else [0] * len(texts)
            return pa.record_batch([batch.column(1), pa.array(found, pa.float64()),
                                    pa.array(map(len, texts), pa.int64())], [name, "weight", "n_chars"])
        return step

    return map_slices(texts, make, f"{carried}, weight double, n_chars long")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``score`` is the probability from 0 to 1 that a reader finds the text
    toxic; empty and missing texts get that of a text without any term.
    """
    lexicon = learn_lexicon(docs, labels)
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = _weigh(docs.select(folded(whole_text()).alias("text"), "doc_id"), lexicon, f"doc_id {kind}")
    normalised = F.greatest("weight", F.lit(0.0)) / F.log(F.col("n_chars") + 20)
    score = 1 / (1 + F.exp(-(normalised * lexicon.slope + lexicon.bias)))
    return (weighed.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
