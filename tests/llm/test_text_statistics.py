"""Phrases, languages and search on small made-up rows, against plain versions."""

import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerlake.llm.common import read_corpus
from ledgerlake.llm.language import identify_languages
from ledgerlake.llm.phrases import mine_phrases
from ledgerlake.llm.search import search_items

SCHEMA = "doc_id long, text string, lang string, n long, score double, prefix string, rank int"
WORDS = "the of and to in is that it was for on are as with his they at be this from".split()


def made_up(seed: int, n: int) -> str:
    """Words of very unequal frequency, with marks, capitals and line ends between them."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS[:rng.randint(1, len(WORDS))]) + rng.choice([" "] * 8 + [". ", ", The ", "\n", "\t ", "é "])
                   for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [*(made_up(i, 40 + i % 7 * 60) for i in range(60)), None, "", " \t\n", ".,;:!?", "the", "The\x00 of\x0cof é東京 " * 40,
             made_up(99, 20_000), "same words again and again " * 30]
    langs = ["en", "en", "de", None]
    return [(i, t, langs[i % 4], 1, 0.5, "x", 1) for i, t in enumerate([*texts, texts[0], texts[0]])]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, least, top):
    """Every phrase counted in one dictionary."""
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and len(w) > len(words) and n >= least
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                             for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked = []
    for lang in total:
        for rank, (_, score, a, phrase, l, r) in enumerate(sorted(x for x in out if x[0] == lang)[:top], 1):
            ranked.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(ranked)


@pytest.mark.parametrize("least, top", [(10, 2000), (3, 25)])
def test_phrases_agree_with_counting_all(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_phrases(docs, min_count=least, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    expected = best_phrases(rows, least, top)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == expected


def test_search_agrees_with_scoring_every_pair(spark, rows):
    items = [(1, "The words of THIS, again"), (2, None), (3, "東京é"), (4, made_up(5, 50)), (5, "nowhere"), (None, "the"), (1, "The words of THIS, again")]
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)) for i, t, *_ in rows}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    df = Counter(t for found in terms.values() for t in set(found))
    expected = []
    for item, text in dict(x for x in items if x[0]).items():
        scores = []
        for doc, found in terms.items():
            m = 100 - 75 + 75 * len(found) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * found.count(t) // (1000 * found.count(t) + 8 * m))
                        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
            scores.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    got = search_items(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_corpus(spark, os.path.join(data_dir, "sf0.01"))
    got = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    known = {r["doc_id"]: r["lang"] for r in docs.where("lang is not null and rlike(text, '[a-z]')").collect()}
    held = [i for i in known if crc32(str(i).encode()) % 4 == 2]
    assert len(got) == docs.count() and all(got[i]["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i in got)
    assert sum(got[i]["lang_pred"] == known[i] for i in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_odd_texts_have_a_defined_language(spark, rows):
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i]["lang_pred"] for i in (60, 61, 62, 63)] == ["und"] * 4
    assert all(r["lang_pred"] in ("en", "de") for i, r in got.items() if i not in (60, 61, 62, 63))
    unlabelled = spark.createDataFrame([(1, "some text", None, 1, 0.5, "x", 1)], SCHEMA)
    assert [(r["lang_pred"], r["score"]) for r in identify_languages(unlabelled).collect()] == [("und", 0.0)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert mine_phrases(docs).count() == identify_languages(docs).count() == search_items(docs, items).count() == 0
    assert search_items(docs, items.where("false")).count() == 0
