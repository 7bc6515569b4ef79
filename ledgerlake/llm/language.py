"""The language of a text by the order of its most frequent letter groups.

Every language has a profile: its groups of one to three letters, the most frequent
first.  A text's own list is compared with each profile by how far every group is out
of place; the language with the least distance is the text's.  Profiles are learned
from documents whose language is known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import map_slices, whole_text
from ledgerlake.llm.toxicity import held_out

PROFILE = 400              # letter groups in a profile, and at most in a text's list
FIT_ROWS = 5_000           # documents that a language's profile is learned from, about
LETTER_BITS = 21           # a code point; three fit into one number
STRETCH = 1_000_000        # characters counted at once, which bounds the memory for long texts
UNKNOWN = "und"


def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of several texts as one: (group, count) by group."""
    if len(parts) == 1:
        return parts[0]
    groups, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return groups, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def letter_groups(text: str, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, count) of the groups of one to three letters of a text, by group.
    Whatever stands between words counts as one blank."""
    def count(part: str) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(f" {part.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.where(letter[codes], codes, 32)
        blank = codes == 32
        codes = codes[~(blank & np.append(False, blank[:-1]))]
        pairs = codes[:-1] << LETTER_BITS | codes[1:]
        triples = pairs[:-1] << LETTER_BITS | codes[2:]
        return np.unique(np.concatenate([codes[codes != 32], pairs, triples]), return_counts=True)

    return _added([count(text[i:i + STRETCH]) for i in range(0, max(len(text), 1), STRETCH)])


def ranked(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent groups in order; equal counts by group."""
    return groups[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Each language's profile, from documents that aren't held out.

    About ``FIT_ROWS`` documents of each language are used, chosen by a hash of
    their id.  Their groups are counted in the tasks and added up by Spark.
    """
    known = docs.where(~held_out() & F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), F.xxhash64("doc_id").alias("key"), whole_text().alias("text"))
    steps = known.groupBy("lang").agg(F.ceil(F.count("*") / FIT_ROWS).alias("step"))   # a row for each language
    chosen = known.join(F.broadcast(steps), "lang").where(F.pmod("key", "step") == 0).select("lang", "text")

    def make():
        letter = _is_letter()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counted: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counted.setdefault(lang, []).append(letter_groups(text, letter))
            rows = [(lang, *row) for lang, parts in counted.items() for row in zip(*(x.tolist() for x in _added(parts)))]
            langs, codes, n = zip(*rows) if rows else [()] * 3
            return pa.record_batch([pa.array(langs, pa.string()), pa.array(codes, pa.int64()), pa.array(n, pa.int64())],
                                   ["lang", "code", "n"])
        return step

    rank = F.expr("row_number() over (partition by lang order by n desc, code)")
    rows = (map_slices(chosen, make, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
            .select("lang", "code", rank.alias("rank")).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["code"])
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


class Profiles:
    """Profiles sorted by group, so that many groups are looked up at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = list(profiles)
        order = [np.argsort(codes) for codes in profiles.values()]
        self.codes = [codes[i] for codes, i in zip(profiles.values(), order)]
        self.ranks = order

    def distances(self, own: np.ndarray) -> list[float]:
        """How far the groups of a text are out of place in each language, from 0
        to 1; a group that a profile lacks is as far off as can be."""
        out, place = [], np.arange(len(own))
        for codes, ranks in zip(self.codes, self.ranks):
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            out.append(float(np.where(codes[at] == own, np.abs(ranks[at] - place), PROFILE).mean()) / PROFILE)
        return out


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document.

    ``score`` is how much nearer the language is than the next one, as a share of the
    latter's distance (from 0 to 1).  Missing texts and those without a letter are ``und`` with
    score 0, and so are all texts if no document has a language.  Of equally near
    languages the first by name counts; repeated rows are judged each.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(Profiles(dict(sorted(learn_profiles(docs).items()))))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def make():
        letter, profiles = _is_letter(), shared.value

        def judge(text: str) -> tuple[str, float]:
            groups, counts = letter_groups(text, letter)
            if not len(groups) or not profiles.names:
                return UNKNOWN, 0.0
            distances = profiles.distances(ranked(groups, counts))
            best, *others = sorted(zip(distances, profiles.names))
            return best[1], 1 - best[0] / others[0][0] if others and others[0][0] else 1 - best[0]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            names, scores = zip(*map(judge, batch.column(2).to_pylist())) if batch.num_rows else ((), ())
            return pa.record_batch([batch.column(0), batch.column(1), pa.array(names, pa.string()),
                                    pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])
        return step

    texts = docs.select("doc_id", held_out().alias("held_out"), whole_text().alias("text"))
    return map_slices(texts, make, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
