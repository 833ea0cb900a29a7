"""Operators with exact results, held against brute force on small tables.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import defaultdict

import duckdb
import pytest

import corpus_pipeline
from stratum.llm import (benchmarks, exact_copies, licenses, near_copies, passages, repeated_bytes, sharding, table,
                         tokens, toxicity)

SCHEMA = "doc_id LONG, text STRING, lang STRING, keep_id STRING, key STRING, first INT"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def folded(text: str | None) -> bytes:
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def made_up_texts() -> list[str | None]:
    """Prose with copies, shared passages, periodic and very long texts, and odd characters."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeéö", k=random.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    shared, long_shared = prose(20), prose(120)
    base = prose(200).split(" ")
    near = []
    for k in range(6):
        copy = list(base)
        copy[10 + 30 * k] = f"changed{k}"
        near.append(" ".join(copy))
    return [None, "", " \t\n", "One", "one", "ONE two", "É", "é", prose(300), prose(300).upper(), shared,
            prose(40) + " " + shared + "\n" + prose(40), shared + " " + prose(30), prose(9) + " " + long_shared,
            long_shared + "  " + prose(70), "ab " * 400, "x" * 1500, prose(40_000), *near, near[0], near[0].upper(),
            "a b c d e", "a b c d e a b c d e", "\x1c\x85 　 漢字 👩‍👩‍👧 don't <|endoftext|>", prose(5)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as a table whose other columns bear names that the operators use themselves."""
    return spark.createDataFrame([(k, t, None, "x", None, 1) for k, t in texts.items()], SCHEMA).repartition(3)


def by_id(frame) -> dict[int, tuple]:
    rows = frame.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}


def test_exact_copies_equal_the_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS FROM '{sf001}/documents.parquet'")
    found = exact_copies.exact_copies_from(spark, sf001)
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(exact_copies.EXACT_COPIES_SQL).fetchall())


def test_exact_copies_of_odd_rows(documents, texts):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[folded(t)].append(k)
    expected = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert by_id(exact_copies.exact_copies(documents)) == expected
    kept = exact_copies.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {max(g) for g in groups.values()}


def test_repeated_strings_equal_brute_force(documents, texts):
    seen = defaultdict(int)
    data = {k: (t or "").encode() for k, t in texts.items()}
    for text in data.values():
        for k in range(len(text) - 399):
            seen[hash(text[k:k + 400])] += 1
    expected = {}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[hash(text[k:k + 400])] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = {k: (*v[:3], bytes(v[3])) for k, v in by_id(repeated_bytes.remove_repeated_strings(documents)).items()}
    assert found == expected
    assert sum(v[1] for v in expected.values()) > 3000


def test_repeated_passages_equal_brute_force(documents, texts):
    words = {k: WORD.findall((t or "").encode()) for k, t in texts.items()}
    first = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][at:at + 13]), k)
    expected = {}
    for k, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first[tuple(own[at:at + 13])] < k:
                gone[at:at + 13] = [True] * 13
        expected[k] = (len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode())
    assert by_id(passages.remove_repeated_passages(documents)) == expected


def test_near_copies_equal_brute_force(documents, texts):
    sets = {}
    for k, t in texts.items():
        own = WORD.findall(folded(t))
        sets[k] = {tuple(own[a:a + 5]) for a in range(max(1, len(own) - 4))} if own else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert by_id(near_copies.near_copies(documents)) == {k: (len(sets[k]), group[k]) for k in sets}


def test_large_clusters_are_searched_in_blocks(documents, monkeypatch):
    whole = by_id(near_copies.near_copies(documents))
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    assert by_id(near_copies.near_copies(documents)) == whole


@pytest.mark.parametrize("block_bytes, pass_bytes", [(1 << 18, 1 << 26), (200, 1 << 26), (200, 400)])
def test_benchmark_hits_equal_brute_force(spark, documents, texts, block_bytes, pass_bytes):
    item = lambda k, a, b: " - ".join((texts[k] or "").split()[a:b])
    items = [("long", item(11, 45, 60)), ("short", "A; b, c"), ("none", "..."), (None, None), ("same", item(11, 45, 60)),
             ("absent", "these words are in no text at all anywhere here today"), ("other", item(8, 100, 130))]
    normal = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(t))
    patterns = defaultdict(set)
    for name, text in items:
        own = normal(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            patterns[tuple(own[k:k + 10])].add(name)
    expected = {}
    for doc_id, text in texts.items():
        own, names = normal(text), set()
        hit = [False] * len(own)
        for size in {len(p) for p in patterns}:
            for k in range(len(own) - size + 1):
                if (p := tuple(own[k:k + size])) in patterns:
                    hit[k:k + size] = [True] * size
                    names |= patterns[p]
        expected[doc_id] = (len(own), sum(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    found = by_id(benchmarks.benchmark_hits(documents, benchmark, block_bytes=block_bytes, pass_bytes=pass_bytes))
    assert {k: v[:3] for k, v in found.items()} == expected
    spans = {k: [normal(texts[k][s.start:s.end]) for s in v[3]] for k, v in found.items()}
    assert {k: sum(map(len, v)) for k, v in spans.items()} == {k: v[1] for k, v in expected.items()}


def test_tokens_equal_the_tiktoken_library_and_decode_to_the_text(documents, texts):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    model = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN,
                              mergeable_ranks=tokens.parse_ranks(tokens.read_file(path)), special_tokens={})
    found = by_id(tokens.decode(tokens.encode(documents, path, offsets=True), path))
    for k, text in texts.items():
        ids, starts, data = found[k]
        assert ids == model.encode_ordinary(text or "")
        assert bytes(data) == (text or "").encode()
        assert len(starts) == len(ids) and starts == sorted(starts)
    digests = by_id(tokens.round_trip_digests(documents, path))
    packed = lambda numbers: hashlib.sha256(struct.pack(f"<{len(numbers)}I", *numbers)).hexdigest()
    assert digests == {k: (len(ids), packed(ids), hashlib.sha256(data).hexdigest(), packed(starts))
                       for k, (ids, starts, data) in found.items()}


def test_last_stage_decodes_its_ids(spark, documents, texts):
    found = by_id(corpus_pipeline.tokenization(spark, documents, "").select("doc_id", "decoded_sha256"))
    assert found == {k: (hashlib.sha256((t or "").encode()).hexdigest(),) for k, t in texts.items()}


def test_license_notices(spark):
    mit, notice = "Released under the MIT License", licenses.NOTICES["BSD"][0]
    rows = [(1, f"Some text before. {mit}. And after."), (2, notice.upper()), (3, None), (4, ""), (5, "MIT License"),
            (6, "word " * 3000 + mit), (7, " ".join(notice.split()[:12]) + " something else entirely follows here"),
            (8, notice.replace("are met", "are fulfilled"))]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "BSD"), (6, "MIT"), (8, "BSD")}
    assert {r.doc_id: r.word for r in found if r.license == "MIT"} == {1: 3, 6: 3000}


def test_short_and_further_license_notices(spark):
    rows = [(1, "Some text. All rights reserved."), (2, "Photo: CC BY 4.0"), (3, "shared as CC BY-SA 4.0, see below"),
            (4, "Released under CC0"), (5, licenses.NOTICES["ISC"][0]), (6, licenses.NOTICES["EPL-2.0"][0]),
            (7, licenses.NOTICES["Unlicense"][0]), (8, "all of the rights were reserved by 4 people"), (9, "CC BY-NC 4.0")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "All-rights-reserved"), (2, "CC-BY-4.0"), (3, "CC-BY-SA-4.0"), (4, "CC0-1.0"), (5, "ISC"), (6, "EPL-2.0"),
        (7, "Unlicense"), (9, "CC-BY-NC-4.0")]
    assert {r.doc_id: r.word for r in found}[1] == 2


def test_licenses_that_differ_in_one_word(spark):
    program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "Public License as published by the Free Software Foundation, either version {} of the License.")
    rows = [(1, "This work is licensed under the GNU General Public License, version 2."),
            (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, program.format("Affero General", 3)), (4, program.format("Lesser General", 3)),
            (5, program.format("General", 2)), (6, program.format("General", 3)),
            (7, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "GPL-2.0"), (2, "GPL-3.0"), (3, "AGPL-3.0"), (4, "LGPL"), (5, "GPL"), (5, "GPL-2.0"), (6, "GPL"),
        (6, "GPL-3.0")]


def test_every_license_notice_is_found_where_it_stands(spark):
    words = lambda text: re.findall("[a-z0-9]+", text.lower())
    runs = lambda found, n: {tuple(found[k:k + n]) for k in range(len(found) - n + 1)}
    notices = {text: name for name, texts in licenses.NOTICES.items() for text in texts}
    documents = {n: f"('The {'plain ' * (n % 9)}text': {notice}; and so on)" for n, notice in enumerate(notices)}
    found = licenses.license_notices(spark.createDataFrame([*documents.items()], "doc_id LONG, text STRING")).collect()
    places = {(r.doc_id, r.notice): (r.word, r.containment) for r in found}
    for n, notice in enumerate(notices):
        assert places[n, notice] == (n % 9 + 2, 1.0)
    for r in found:  # what else is found must hold four fifths of its notice too
        size = min(len(words(r.notice)), licenses.SHINGLE)
        wanted = runs(words(r.notice), size)
        assert len(wanted & runs(words(documents[r.doc_id]), size)) >= 0.8 * len(wanted)


def test_shards_are_even_and_stay_when_one_leaves():
    names = [f"s{k}" for k in range(20)]
    full, less = sharding.fill_slots(names, 5003), sharding.fill_slots(names[:-1], 5003)
    sizes = [full.count(name) for name in names]
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(full, less))
    assert moved < 3 * 5003 / 20


def test_slots_go_to_the_first_that_prefers_them():
    names, slots = ["a", "b", "c", "d"], 101
    preferences = []
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        preferences.append([(first + k * step) % slots for k in range(slots)])
    assert all(sorted(order) == list(range(slots)) for order in preferences)
    owner = {}
    while len(owner) < slots:
        turn = len(owner) % len(names)
        owner[next(slot for slot in preferences[turn] if slot not in owner)] = names[turn]
    assert sharding.fill_slots(names, slots) == [owner[slot] for slot in range(slots)]


def test_every_document_has_one_shard(documents, texts):
    found = by_id(sharding.place(documents, "doc_id"))
    assert found.keys() == texts.keys()
    assert all(shard in sharding.SHARDS for _, shard in found.values())


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id STRING, text STRING")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    for result in (exact_copies.exact_copies(none), repeated_bytes.remove_repeated_strings(none),
                   passages.remove_repeated_passages(none), near_copies.near_copies(none),
                   benchmarks.benchmark_hits(none, benchmark), tokens.encode(none, path),
                   licenses.license_notices(none), sharding.place(none, "doc_id")):
        assert result.count() == 0


def test_rows_without_an_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (2, "b")], "doc_id LONG, text STRING")
    gone = spark.createDataFrame([(1,)], "id LONG")
    assert sorted(r.text for r in table.without(rows, gone).collect()) == ["a", "b"]


def test_cleaning_drops_what_it_should_and_nothing_else(spark):
    base = " ".join(f"w{k}" for k in range(60))
    passage = "the river that crosses the old town was frozen for ten weeks"
    rows = [(1, base, "en"), (2, base + " more", "en"), (3, "A calm text.", "de"), (4, "You are an idiot.", "en"),
            (5, f"So {passage} then", None), (6, None, "en"), (7, "", None), (None, "You are an idiot.", "fr")]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING, score STRING")
    labels = spark.createDataFrame([], "doc_id LONG, toxic INT, quality INT")
    benchmark = spark.createDataFrame([("q1", passage), ("q2", None), ("q3", "")], "item_id STRING, text STRING")
    for kept, gone in ((toxicity.drop_toxic(documents, labels), 4), (near_copies.drop_near_copies(documents), 2),
                       (benchmarks.drop_contaminated(documents, benchmark), 5)):
        assert kept.columns == documents.columns
        assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for r in rows if r[0] != gone), key=repr)
