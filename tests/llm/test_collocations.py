"""Phrase mining against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from stratum.llm import collocations


def expected_phrases(rows: list[tuple[str | None, str | None]], top: int) -> dict[tuple[str, int], tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: n for key, n in counts.items() if n >= 30 and len(key[1]) > 1}
    covered = Counter()
    for (lang, words), n in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                covered[lang, words[i:i + k]] = max(covered[lang, words[i:i + k]], n)
    scored = {}
    for (lang, words), a in found.items():
        if 100 * covered[lang, words] >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        l, r = min(cuts, key=lambda cut: 2000000 * a // sum(cut))
        scored.setdefault(lang, []).append((-(2000000 * a // (l + r)), -a, " ".join(words).encode(), l, r))
    return {(lang, rank): (phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, rows in scored.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(6)
    vocabulary = ["a", "the", "Öl", "new", "york", "city", "hall", "x y", "漢字", *(f"w{k}" for k in range(40))]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(n: int) -> str:
        words = []
        while len(words) < n:
            words += rng.choice([["New", "York", "City", "Hall"], ["new", "york"], ["hand", "in", "hand"],
                                 *[rng.choices(vocabulary, weights)] * 9])
        return "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for word in words)

    rows = [(text(rng.randint(0, 300)), rng.choice(["en", "en", "de", None])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" . ", "fr"), ("one rare phrase", "fr"), ("tick tock " * 50, "xx")]


def found_phrases(frame) -> dict[tuple[str, int], tuple]:
    return {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in frame.collect()}


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "text STRING, lang STRING, phrase STRING, n INT")
    expected = expected_phrases(rows, 2000)
    assert len(expected) > 50
    assert found_phrases(collocations.collocations(documents.repartition(3))) == expected
    assert found_phrases(collocations.collocations(documents, top=7)) == expected_phrases(rows, 7)
    monkeypatch.setattr(collocations.scan, "SLICE_BYTES", 200)  # long texts are cut at the ends of pieces
    parts = [part for row in rows if row[0] for part in collocations._parts(collocations.pa.array([row[0]]))]
    assert b"".join(part.data.tobytes() for part in parts).decode() == "".join(text or "" for text, _ in rows)
    assert len(parts) > len(rows)


def test_tables_without_phrases(spark):
    documents = spark.createDataFrame([("a b", "en"), (None, None)], "text STRING, lang STRING")
    assert collocations.collocations(documents).count() == 0
    assert collocations.collocations(documents.limit(0)).count() == 0
