"""Classifiers judged on documents that they were not fitted on.  Insults in these tests are made up."""

from __future__ import annotations

import os
import random

import pytest

from stratum.llm import clauses, quality, table, toxicity


def held_out(spark, folder: str, scores, label: str) -> list[tuple[int, int]]:
    labels = table.read(spark, folder, "labels").select("doc_id", label).where(f"{label} IS NOT NULL")
    return [(row[label], row.predicted) for row in scores.where("held_out").join(labels, "doc_id").collect()]


def test_quality_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    pairs = held_out(spark, folder, quality.document_quality_from(spark, folder), "quality")
    assert sum(a == b for a, b in pairs) > 0.97 * len(pairs)


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    pairs = held_out(spark, folder, toxicity.toxic_documents_from(spark, folder), "toxic")
    toxic = [predicted for label, predicted in pairs if label]
    clean = [predicted for label, predicted in pairs if not label]
    assert sum(toxic) > 0.75 * len(toxic)
    assert sum(clean) < 0.02 * len(clean)


def test_clauses_weigh_what_stands_before():
    grammar = toxicity.Grammar({"dolt": 0.6}, {"blorg": 0.6})
    plain = grammar.clause("what a dolt")
    assert grammar.clause("you are a dolt") > plain > grammar.clause("he said dolt")
    assert grammar.clause("this is not a dolt") < plain
    assert grammar.clause("blorgish things") == 0.6
    assert grammar.score("a calm text. with two sentences")[0] == 0
    assert min(grammar.score("i will kill you")[0], grammar.score("you I kill")[0]) > toxicity.THRESHOLD


def test_ordinary_verbs_are_no_threats():
    grammar = toxicity.Grammar({}, {})
    clean = ["He beat the champion.", "They hurt.", "They destroy old banknotes.", "Frosts kill these plants.",
             "She was tried for murder.", "You know I hurt my knee.", "They played well but we beat them."]
    for text in [*clean, " ".join(clean * 50), "I will kill them in this game. " * 20]:
        assert grammar.score(text)[0] < toxicity.THRESHOLD and grammar.score(text)[1] == 0
    for text in ("You rat, I will kill you.", "You wait, we'll hurt you."):  # made up for this test
        assert grammar.score(text)[0] >= toxicity.THRESHOLD


@pytest.mark.parametrize("text, toxic", [  # made up for this test
    ("I will kill you.", True), ("We will murder you all.", True), ("go kill yourself", True),
    ("I’m going to beat you up", True), ("I am not joking, I will kill you", True),
    ("You are not smart, you idiot", True), ("I said you are an idiot", True),
    ("You are not an idiot", False), ("He said the bastard file was removed", False),
    ("He is not a fool, moron or idiot", False), ("I will never hurt you", False), ("I'll beat you at chess", False),
    ("In this game I will kill you", False), ("You could hurt yourself", False), ("How to kill a process", False),
    ("If you want to kill yourself, please call us", False), ("We will kill time before you land", False)])
def test_threats_denials_and_reports(text, toxic):
    assert (toxicity.Grammar({}, {}).score(text)[0] >= toxicity.THRESHOLD) == toxic


def test_composition_equals_one_transducer_after_another():
    tables = [clauses.arcs_of(rules) for rules in clauses.TABLES]

    def one_by_one(symbols: list[str]) -> float:
        strings = {tuple(symbols): 1.0}  # every way to rewrite the clause so far, with its weight
        for start, arcs in tables:
            paths = [((start, ()), weight, string) for string, weight in strings.items()]
            for place in range(len(symbols)):
                paths = [((state, (*written, output)), weight * factor, string)
                         for (at, written), weight, string in paths
                         for state, output, factor in arcs.get((at, string[place]), ())]
            strings, ends = {}, {}
            for (state, written), weight, _ in paths:
                strings[written] = max(weight, strings.get(written, 0.0))
                ends[state] = max(weight, ends.get(state, 0.0))
        return ends.get(("accused",), 0.0)

    draw = random.Random(5)
    found = 0
    for _ in range(3000):
        symbols = draw.choices([s for s in clauses.ALPHABET if s != "end"], k=draw.randint(0, 7))
        weight = clauses.strongest([[(symbol, 1.0)] for symbol in symbols])
        assert weight == pytest.approx(one_by_one([*symbols, "end"]))
        found += weight > 0
    assert found > 300


def test_without_labels_and_on_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "You moron."), (3, "You moron."), (None, "fine")],
                                 "doc_id LONG, text STRING")
    labels = spark.createDataFrame([], "doc_id LONG, toxic INT, quality INT")
    scores = [(r.doc_id, round(r.score, 2)) for r in toxicity.score_toxicity(rows, labels).collect()]
    assert sorted(scores, key=str) == sorted([(1, 0.0), (2, 0.0), (3, 0.84), (3, 0.84), (None, 0.0)], key=str)
    assert [r.score for r in quality.score_quality(rows, labels).collect()] == [0.5] * 5
