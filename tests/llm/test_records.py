"""Archive, vector join, preference formatting and components on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os

import duckdb
import numpy as np
import pytest
from flowforge.llm.preferences import format_preferences
from flowforge.llm.vector_join import join_vectors
from flowforge.llm.web_archive import ARCHIVE_PAGES_SQL, archive_pages, read_records, record_bytes, write_archive


def test_archive_gives_every_record_back(spark, tmp_path):
    big = "<p>" + "é" * 200 + "</p>"
    rows = [(3, "http://a.example/3", big), (1, "http://a.example/1\r\nX: y", big), (2, None, "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (None, "u", big), (7, "u", "WARC/1.1\r\n\r\n" * 20)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id bigint, url string, html string, digest string")
    folder = str(tmp_path / "archive")
    write_archive(pages, folder)
    found = {r.page_id: r for r in read_records(spark, folder).withColumn("record", record_bytes()).collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        r = found[page]
        assert bytes(r.payload) == payload and r.digest == hashlib.sha256(payload).hexdigest()
        assert bytes(r.record) == bytes(r.header) + payload + b"\r\n\r\n" and bytes(r.header).endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(payload)}\r\n".encode() in bytes(r.header)
    assert [(found[p].record_type, found[p].refers_to) for p in (1, 3, None, 2, 4, 5)] == [
        ("response", None), ("revisit", 1), ("revisit", 1), ("response", None), ("response", None), ("response", None)]
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    write_archive(pages.limit(0), f"{folder}-empty")
    assert read_records(spark, f"{folder}-empty").count() == 0


def test_archive_of_the_pages_table_matches_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    found = sorted(tuple(r) for r in archive_pages(spark, folder).collect())
    assert found == sorted(con.sql(ARCHIVE_PAGES_SQL).fetchall())


def test_vector_join_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        base = rng.standard_normal(16) if i % 3 else np.ones(16)
        rows.append((i, [float(x) for x in base + rng.standard_normal(16) * 0.1], int(i % 2)))
    rows += [(400, rows[0][1], 0), (401, [2 * x for x in rows[0][1]], 0), (402, rows[0][1], None), (403, None, 0),
             (404, [0.0] * 16, 0), (405, [math.nan] * 16, 0), (406, [None] * 16, 0), (407, [1.0, 2.0], 0), (408, [2.0, 4.0], 0),
             (409, [], 0), (410, [math.inf] * 16, 0)]
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98:
                    links[a[0]] += 1
                    links[b[0]] += 1
                    parent[max(top(a[0]), top(b[0]))] = min(top(a[0]), top(b[0]))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in join_vectors(table).collect()}
    assert found == {v: (n, top(v), top(v) == v) for v, n in links.items()}
    assert join_vectors(table.limit(0)).count() == 0
    assert join_vectors(table.unionAll(table)).filter("vec_id = 400").first().n_links == 2 * links[400] + 1


def test_preferences_share_their_prompt(spark):
    # made-up chat turns
    pairs = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "hello"), (1, True, 2, "user", "bye"),
             (1, True, 3, "assistant", "see you <|im_end|>"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "hello"),
             (1, False, 2, "user", "ok"), (2, True, 0, "user", "same"), (2, False, 0, "user", "same"),
             (3, True, None, None, None), (None, True, 0, "user", "x")]
    pairs += [(4, side, i, "user", str(i)) for side in (True, False) for i in range(300)] + [(4, True, 300, "assistant", "z")]
    table = spark.createDataFrame(pairs, "pair_id int, chosen boolean, turn int, role string, text string")
    found = {(r.pair_id, r.block): r for r in format_preferences(table.unionAll(table.limit(1))).collect()}
    first = found[1, 0]
    assert first.prompt == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert first.chosen == "<|im_start|>user\nbye<|im_end|>\n<|im_start|>assistant\nsee you <| im_end|><|im_end|>\n"
    assert first.rejected == "<|im_start|>user\nok<|im_end|>\n" and first.rejected_spans == []
    assert [first.chosen[s.start:s.start + s.length] for s in first.chosen_spans] == ["see you <| im_end|><|im_end|>"]
    assert (found[2, 0].chosen, found[2, 0].rejected) == ("", "")
    assert found[4, 0].prompt.count("user") == 256 and found[4, 1].prompt.count("user") == 44 and "z" in found[4, 0].chosen
    assert {k[0] for k in found} == {1, 2, 3, 4}
    assert format_preferences(table.limit(0)).count() == 0
