"""Operators on documents against brute-force versions on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowforge.llm import language_models
from flowforge.llm.language_models import add_scores

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, size int, score int"
WORDS = {"en": "the cat sat on a mat and then it went home with some old friends of ours today".split(),
         "de": "die katze saß auf der matte und ging dann mit einigen alten freunden nach hause".split()}


def words(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def made_up_rows():
    rng = random.Random(3)
    passage = words(rng, "en", 40)
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        text = words(rng, lang, rng.choice([3, 30, 200]))
        if i % 7 == 0:
            text += "\n" + passage + " " + str(i)
        rows.append([i, text, lang, f"s{i % 4}"])
    long = words(rng, "en", 6000)
    rows += [[100, long, "en", "s1"], [101, long + " end", "en", "s1"], [102, long, None, None],
             [103, None, "en", "s0"], [104, "", "de", None], [105, " \n\t ", None, "s2"], [106, "12 34 !", None, "s2"],
             [107, "a" * 700, "en", "é"], [108, "ß  x  日本 <|endoftext|> don't", "de", "s3"]]
    return [(i, t, lang, s, len(t or ""), "extra", 5, 6) for i, t, lang, s in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_ids(spark, rows):
    """Repeated rows, repeated ids with other texts and null ids."""
    more = [rows[0], rows[0], (1, "another text under a used id", "en", "s0", 5, "", 0, 0), (None, rows[5][1], "en", None, 5, "", 0, 0),
            (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows[:20] + more, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = (text or "").split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_scores_tell_target_from_background(docs, nothing, odd_ids):
    scored = add_scores(docs, F.expr("if(doc_id % 2 = 0, coalesce(lang = 'de', false), null)")).collect()
    held_out = [r for r in scored if r.doc_id % 2 and r.doc_id < 60]
    assert all((r.score < 0) == (r.lang == "de") for r in held_out)
    assert all(r.score is None for r in scored if r.doc_id in (103, 104, 105))
    assert add_scores(odd_ids, F.lit(None).cast("boolean")).count() == odd_ids.count()
    assert add_scores(nothing, F.lit(False)).count() == 0


def test_scores_use_every_word_and_pair(docs, rows, monkeypatch):
    """Losses equal those of plain dictionaries, whose word probabilities add up to 1."""
    monkeypatch.setattr(language_models, "BUCKET_BYTES", 30_000)
    monkeypatch.setattr(language_models, "FREQUENT_SHARE", 0.02)
    texts = {r[0]: re.findall(r"[^ \t\n\v\f\r]+", r[1] or "") for r in rows}
    vocabulary = {w for text in texts.values() for w in text}
    scored = {r.doc_id: r for r in add_scores(docs, F.expr("doc_id % 2 = 0")).collect()}
    assert {i: r.n_words for i, r in scored.items()} == {i: len(text) for i, text in texts.items()}
    for i in (0, 1, 7, 14, 100, 101, 106, 107, 108):
        for parity, name in enumerate(("target_bits", "background_bits")):
            single, pairs = Counter(), Counter()
            for other, text in texts.items():
                if other % 2 == parity and other != i and text:
                    single.update(["<start>", *text])
                    pairs.update(zip(["<start>", *text], [*text, "<end>"]))
            total = sum(single.values()) - single["<start>"] + len(vocabulary) + 1

            def chance(before, word):
                prior = 0 if word == "<end>" else 100 * (single[word] + 1) / total
                return (pairs[before, word] + prior) / (single[before] + 100)

            bits = -sum(math.log2(chance(*pair)) for pair in zip(["<start>", *texts[i]], texts[i]))
            assert scored[i][name] == pytest.approx(bits / len(texts[i]), rel=1e-5)
            for before in ("<start>", texts[i][0]):
                assert sum(chance(before, w) for w in [*vocabulary, "<unknown>", "<end>"]) == pytest.approx(1)
