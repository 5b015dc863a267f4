"""Token counts, vector codes and ranked search against brute-force versions on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from flowforge.llm import ranked_search, vector_codes
from flowforge.llm.ranked_search import BestDocuments, rank_documents
from flowforge.llm.token_counts import FrequentWords
from flowforge.llm.vector_codes import compress_vectors, entry_groups, reassign

DOCS = "doc_id bigint, text string, size int, score int, rank int"
WORDS = "the cat sat on a mat and then it went home with Some old friends of ours today don't naïve 日本 x1 _y".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    found = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 4, 40, 300]))) for _ in range(150)]
    found += [found[3], found[3], None, "", " \n\t ", "a  b　 c  d ", "<|endoftext|> and <|endoftext|>x", "q" * 5000,
              " " * 3000, " ".join(rng.choice(WORDS) + str(rng.random()) for _ in range(9000)), "12,5% … !?", "A" + "é" * 40]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_frequent_words_keep_their_slots():
    table = FrequentWords(bits=1)
    often, seldom, other = (np.array([h], np.uint64) for h in (5, 6, (1 << 63) + 1))
    for word, votes in ((seldom, 2), (often, 9), (seldom, 3), (other, 1)):
        new = table.challengers(word, np.array([votes]))
        table.put(word[new], np.full(len(new), 4, np.uint32))
    known, tokens = table.find(np.concatenate([often, seldom, other]))
    assert known.tolist() == [True, False, True] and tokens[0] == 4


def brute_codes(rows, entries, parts=16, rounds=2):
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0], r[1]))
    vectors = np.array([[math.floor(256 * x) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.array([((vectors[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)])

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for entry in set(codes[p]):
                members = vectors[codes[p] == entry, p]
                books[p, entry] = members.sum(0) // len(members)
    codes = nearest()
    errors = sum(((vectors[:, p] - books[p][codes[p]]) ** 2).sum(1) for p in range(parts)).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((row[0], bytes(code.tolist()).hex(), error, by_label[row[2]], digest)
                  for row, code, error in zip(rows, codes.T, errors))


@pytest.mark.parametrize("count", [400, 20, 1])
def test_vector_codes_match_brute_force(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(9, 32))
    rows = [(i, (centres[i % 9] + rng.normal(scale=0.2, size=32)).tolist(), None if i % 5 == 0 else i % 3) for i in range(count)]
    rows += [(1000, None, 1), (-1, [None] * 32, 1), (-2, [math.nan] * 32, 1), (-3, [math.inf] * 32, 2), rows[0], rows[0],
             (1001, [0.0] * 32, None), (1002, [-90.0] * 32, 2)]
    table = spark.createDataFrame([(*r, "other", 7) for r in rows],
                                  "vec_id bigint, embedding array<double>, label int, code string, error int").repartition(4)
    assert sorted(map(tuple, compress_vectors(table).collect())) == brute_codes(rows, 64)


def test_vector_codes_of_empty_and_uneven_tables(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([(1, None, 2)], schema)).collect() == []
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 16, 2), (2, [1.0] * 32, 2)], schema))


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(2)
    parts = np.floor(rng.normal(scale=60, size=(5000, 4)))
    history, groups = [parts[:64].copy()], entry_groups(parts[:64])
    entries = np.zeros(5000, np.uint8)
    bounds, rounds = np.zeros((5000, vector_codes.GROUPS), np.uint16), np.zeros((5000, vector_codes.GROUPS), np.uint8)
    compared = []
    for _ in range(6):
        compared.append(reassign(parts, entries, bounds, rounds, history, groups))
        assert (entries == ((parts[:, None] - history[-1]) ** 2).sum(2).argmin(1)).all()
        history.append(np.array([np.floor(parts[entries == e].mean(0)) if (entries == e).any() else history[-1][e]
                                 for e in range(64)]))
    assert compared[0] == 5000 * 64 and max(compared[1:]) < compared[0] / 2


def brute_ranks(items, texts, best=10):
    def terms(text):
        found = re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", text or "")
        return Counter(t.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for t in found)

    docs = {i: t for i, t in enumerate(map(terms, texts)) if t}
    total = sum(sum(t.values()) for t in docs.values())
    frequency = Counter(t for found in docs.values() for t in found)
    ranked = []
    for item, text in items:
        scores = []
        for doc, found in docs.items():
            length = 10 + 90 * sum(found.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * frequency[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * length)) for t in terms(text) if t in found)
            if score > 0:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(ranked)


def test_ranked_documents_match_brute_force(spark, docs, texts, monkeypatch):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 3, 12])))) for i in range(45)]
    items += [(50, None), (51, "!?"), (52, "unheardof"), (53, texts[3]), (54, "É 日本 CAT")]
    table = spark.createDataFrame([(*x, 1) for x in items], "item_id bigint, text string, doc_id int")
    expected = brute_ranks(items, texts)
    assert sorted(map(tuple, rank_documents(table, docs).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 20)  # several passes give the same
    assert sorted(map(tuple, rank_documents(table, docs).collect())) == expected


def test_ranked_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the cat")], "item_id bigint, text string")
    assert rank_documents(items, docs.filter("doc_id < 0")).collect() == []
    assert rank_documents(items.filter("item_id < 0"), docs).collect() == []


def test_node_bounds_prune_batches():
    """Documents with other terms than an item's are skipped as whole nodes."""
    table = np.zeros((40, 1024), np.float32)
    table[np.arange(1024) // 26, np.arange(1024)] = 1000 + np.arange(1024)
    items = [(np.array([t]), np.array([5.0])) for t in range(40)]
    middle = [(np.arange(i, min(i + 16, 40)), np.full(min(16, 40 - i), 5.0)) for i in range(0, 40, 16)]
    search = BestDocuments([[(np.arange(40), np.full(40, 5.0))], middle, items], np.zeros(40), 10)
    search.add(np.arange(1024), table)
    assert search.compared < 40 * 1024 / 2
    assert all(len(scores) == 10 for scores, _ in search.found[:39])
    assert search.found[0][1].tolist() == list(range(25, 15, -1))
