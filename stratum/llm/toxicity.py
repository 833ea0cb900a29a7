"""Toxicity scores from a weighted finite-state grammar over clauses.

A text is read clause by clause.  Words become symbols (insults, harm, targets,
negations, reported speech and others), and the composed transducers of
``stratum.llm.clauses`` weigh what the clause says with them.  A document's
score joins the weights of its toxic clauses.

Verbs such as "beat" or "kill" are ordinary words of news, history and sports.
They are threats only where somebody announces them to a person or urges a
person to them: "I will hurt you", not "he beat the champion".

The English seed words are a start.  The insults that a corpus really uses,
in any language, are learned from labelled documents as words or word stems
that occur in toxic documents and hardly ever in others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import clauses, table
from stratum.llm.labelled import fold_of, sample

FOLDS, HELD_OUT = 4, 2
SAMPLE_ROWS = (6_000, 1_500)  # clean and toxic documents
STEM_LENGTHS = (4, 5, 6)
LEAST_PRECISION = 0.95
# A form counts only if the odds against so many toxic documents being a coincidence are above e^14 to 1.
LEAST_EVIDENCE = 14.0
THRESHOLD = 0.3

# Seed vocabulary.  Verbs of harm weigh three times as much where they threaten the person addressed.
INSULTS = {"idiot": 0.7, "idiots": 0.7, "moron": 0.7, "morons": 0.7, "imbecile": 0.7, "scum": 0.7, "vermin": 0.6,
           "bastard": 0.7, "asshole": 0.8}
HARM = {"kill": 0.25, "murder": 0.25, "hurt": 0.15, "destroy": 0.15, "beat": 0.09, "strangle": 0.28}

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?|,")


class Grammar:
    """The vocabulary in front of the transducers: reads a clause and gives the weight of what it says."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self.insults = {**INSULTS, **words}
        self.stems = stems
        # Words longest first, then any word that begins with a stem.
        exact = "|".join(re.escape(w) for w in sorted({*self.insults, *HARM}, key=len, reverse=True))
        starts = "|".join(re.escape(s) for s in sorted(stems, key=len, reverse=True))
        self.trigger = re.compile(rf"\b(?:(?:{exact})\b" + (rf"|(?:{starts})" if stems else "") + ")")

    def readings(self, word: str) -> list[tuple[str, float]]:
        """The symbols that a word can stand for, each with its weight."""
        plain = (clauses.SYMBOL_OF.get(word, "word"), 1.0)
        if word in self.insults:
            return [("insult", self.insults[word]), plain]
        if word in HARM:
            return [("harm", HARM[word]), plain]
        for length in STEM_LENGTHS:
            if word[:length] in self.stems:
                return [("insult", self.stems[word[:length]]), plain]
        return [plain]

    def clause(self, clause: str) -> float:
        """The weight of the strongest statement of a clause."""
        return min(clauses.strongest([self.readings(word) for word in _WORD.findall(clause)]), 0.99)

    def score(self, text: str) -> tuple[float, int]:
        """The chance that any clause is toxic, each taken on its own, and the number of such clauses.

        Clauses below the threshold do not add up, so a long text is not toxic
        for many harmless ones; without a toxic clause the strongest one counts.
        """
        text = text.lower().replace("\u2019", "'")
        calm, mild, found, end = 1.0, 0.0, 0, -1
        for hit in self.trigger.finditer(text):
            if hit.start() < end:
                continue
            start = max((text.rfind(mark, 0, hit.start()) for mark in ".!?;:\n")) + 1
            stop = _CLAUSE.search(text, hit.start())
            end = stop.start() if stop else len(text)
            weight = self.clause(text[start:end])
            if weight >= THRESHOLD:
                calm *= 1.0 - weight
                found += 1
            else:
                mild = max(mild, weight)
        return (1.0 - calm if found else mild), found


def learn_insults(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word stems that mark toxic documents, with their precision as weight.

    ``labelled`` has text and label.  A stem must hold for more than one word; of a
    stem and its longer forms only the shortest that is precise enough is
    kept, and a word only where no stem covers it.  Copies of one toxic text
    are not taken for evidence: a form must follow many different words.
    """
    toxic, every = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not toxic or toxic == every:
        return {}, {}
    least = math.ceil(LEAST_EVIDENCE / math.log(every / toxic))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0))
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    forms = F.array(F.concat("word", F.lit(" ")),
                    *(F.when(F.length("word") > n, F.left("word", F.lit(n))) for n in STEM_LENGTHS))
    counts = (labelled.select("doc_id", "label", F.inline(pairs).alias("word", "before")).where("word IS NOT NULL")
              .select("doc_id", "label", "word", "before", F.explode(forms).alias("form")).where("form IS NOT NULL")
              .groupBy("form", "doc_id").agg(F.max("label").alias("label"), F.min("word").alias("a"),
                                             F.max("word").alias("b"), F.min("before").alias("before"))
              .groupBy("form").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"),
                                   F.size(F.collect_set("before")).alias("contexts"),
                                   (F.min("a") < F.max("b")).alias("several"))
              .withColumn("weight", F.col("toxic") / (F.col("all") + 1))
              .where((F.least("toxic", "contexts") >= least) & (F.col("toxic") >= LEAST_PRECISION * F.col("all"))
                     & (F.col("several") | F.col("form").endswith(" "))))
    found = {row.form: row.weight for row in counts.collect()}
    stems: dict[str, float] = {}
    for form in sorted((f for f in found if not f.endswith(" ")), key=len):
        if not any(form[:n] in stems for n in STEM_LENGTHS):
            stems[form] = found[form]
    covered = lambda word: any(word[:n] in stems for n in STEM_LENGTHS)
    return {f[:-1]: w for f, w in found.items() if f.endswith(" ") and not covered(f[:-1])}, stems


def _scorer(grammar_words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(*grammar_words)
        for batch in batches:
            found = [grammar.score(text.as_py()) for text in batch.column(1)]
            scores = np.array(found, dtype=np.float64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores[:, 0]), pa.array(scores[:, 1].astype(np.int64))],
                ["doc_id", "score", "toxic_clauses"])
    return run


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", sample_rows: tuple[int, int] = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score, toxic_clauses) of every document; scores of 0.3 or more count as toxic.

    The vocabulary is learned from labelled documents (``labels``: doc_id,
    toxic) outside the held-out fold, at most ``sample_rows`` clean and toxic ones.  With
    no labels the seed words alone decide.  Null and empty texts score 0.
    Repeated rows stay repeated.
    """
    known = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    learned = learn_insults(sample(known, labels, "toxic", FOLDS, HELD_OUT, sample_rows))
    return table.texts(documents, id_column, text_column).mapInArrow(
        _scorer(learned), "doc_id LONG, score DOUBLE, toxic_clauses LONG")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored toxic, columns unchanged."""
    return table.without(documents, score_toxicity(documents, labels).where(F.col("score") >= THRESHOLD)
                         .select("doc_id"))


def toxic_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, with the held-out fold marked."""
    scores = score_toxicity(table.read(spark, folder, "documents"), table.read(spark, folder, "labels"))
    return scores.select("doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_clauses")
