"""Spelling variants against brute force.  All words are made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from stratum.llm import spellings


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_variants(counts: Counter) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * words[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (n, len(near[w]), forms[w], words.get(forms[w]), root(w)) for w, n in words.items()}


def found_variants(frame) -> dict[str, tuple]:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


def made_up_words() -> Counter:
    rng = random.Random(8)
    counts = Counter({"abcdefgh": 4000, "abcdefgi": 300, "abcdefi": 25, "abcdefiß": 2, "aaaaaaa": 3, "aaaaaaaa": 40,
                      "x" * 90: 2, "x" * 91: 20, "short": 50, "single1": 1, None: 4})
    for _ in range(250):
        counts["".join(rng.choices("abé", k=rng.randint(7, 9)))] += rng.choice([1, 2, 3, 40])
    return counts


def test_variants_equal_brute_force(spark, monkeypatch):
    counts = made_up_words()
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word STRING").repartition(3)
    expected = expected_variants(counts)
    assert any(row[4] == "abcdefgh" for word, row in expected.items() if word == "abcdefi")  # a chain of two forms
    assert found_variants(spellings.variants(words)) == expected
    monkeypatch.setattr(spellings, "MAX_BLOCKS", 20)  # several broadcasts, one after another
    assert len(spellings.layouts(spellings.vocabulary(words))) > 1
    assert found_variants(spellings.variants(words)) == expected
    assert spellings.variants(words.limit(0)).count() == 0


def test_words_and_typing_errors(spark):
    texts = {1: None, 2: "", 3: "Straßenbahn ÉTUDIANT×étudiant, twelve-letters abcdefg1hijklmno", 4: "Ärgerlich " * 3}
    texts |= {k: " ".join(np.random.default_rng(k).choice(["Lettered", "mistakes", "GREATLY", "tiny"], 40)) for k in range(5, 60)}
    documents = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id LONG, text STRING, word STRING")
    expected = Counter()
    for doc_id, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            expected[run] += 1
    found = spellings.vocabulary(spellings.with_typing_errors(spellings.letter_runs(documents)))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
