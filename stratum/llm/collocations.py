"""Phrase mining: words that stand together more often than their parts suggest.

Phrase counts are weighted acyclic automata: a state is a phrase, an arc adds
a word, and the weight of a state is how often its phrase occurs.  Every block
of text builds its own automaton level by level from sorted (state, word)
arcs.  States bear the words that lead to them, so the union of all automata is
a sum over equal names, and the weight of any part of a phrase is found by
following the part from the root: a join on its name.

A phrase is no more frequent than its pairs of words.  A first scan counts
hashes of words and pairs, and the automata of the second scan grow only along
frequent ones.  Hashes only rule out; all counts are those of the words
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm import scan, table
from stratum.llm.bits import bit_table, may_hold
from stratum.llm.steps import settle

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000  # phrases reported for each language
SCALE = 2_000_000
COVERED_PERCENT = 80  # a phrase goes if a longer one has this share of its occurrences
NO_LANGUAGE = "und"

BLANK, STOP = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09]] = True
STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Block:
    """The words of a run of texts: their text, language, and whether the next word follows in the same piece."""

    def __init__(self, texts: scan.TextSlice, languages: np.ndarray):
        self._data = scan.FOLD[texts.data]
        self._words = words = scan.words(texts, BLANK | STOP, fold=True)
        self.language = languages[words.row_of()]
        piece = np.cumsum(STOP[texts.data])[words.starts]
        row = words.row_of()
        self.joined = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])

    def __len__(self) -> int:
        return len(self._words.starts)

    def keys(self, language_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every word and of every pair of neighbours, within their language."""
        hashes = scan.mix(self._words.hashes + language_hashes[self.language])
        return hashes, scan.runs(hashes, 2)

    def words(self) -> pa.DictionaryArray:
        """The words themselves, as cut from the text."""
        edges = np.stack([self._words.starts, self._words.ends], axis=1).ravel().astype(np.int32)
        with_gaps = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(self._data)])
        return with_gaps.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()


def _parts(column: pa.Array) -> Iterator[scan.TextSlice]:
    """The texts in slices; a text longer than a slice is cut at the ends of pieces."""
    for texts in scan.slices(column):
        if len(texts.data) <= 2 * scan.SLICE_BYTES:
            yield texts
            continue
        stops, start = np.flatnonzero(STOP[texts.data]), 0
        while start < len(texts.data):
            at = np.searchsorted(stops, start + scan.SLICE_BYTES)
            end = int(stops[at]) + 1 if at < len(stops) else len(texts.data)
            yield scan.TextSlice(texts.first, texts.data[start:end], np.array([0, end - start]))
            start = end


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[_Block, pa.Array]]:
    languages = batch.column("lang").dictionary_encode()
    codes = languages.indices.to_numpy()
    for texts in _parts(batch.column("text")):
        block = _Block(texts, codes[texts.first:texts.first + len(texts.bounds) - 1])
        if len(block):
            yield block, languages.dictionary


def _language_hashes(names: pa.Array) -> np.ndarray:
    data = np.frombuffer("".join(names.to_pylist()).encode(), dtype=np.uint8)
    ends = np.cumsum(pc.binary_length(names).to_numpy())
    return scan.span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, names in _blocks(batch):
            words, pairs = block.keys(_language_hashes(names))
            keys, counts = np.unique(np.concatenate([words, pairs[block.joined]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _frequent_keys(texts: DataFrame, min_count: int) -> Broadcast:
    counts = texts.mapInArrow(_count_keys, "key LONG, n LONG").groupBy("key").agg(F.sum("n").alias("n"))
    return bit_table(counts.where(F.col("n") >= min_count).select("key"))


def _automaton(block: _Block, names: pa.Array, frequent: np.ndarray) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """(language, phrase, weight) of every state of a block's automaton, level by level.

    The root of a language weighs all its words.  A state on level k stands at
    every position where its k words begin.
    """
    words = block.words()
    text, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
    totals = np.bincount(block.language, minlength=len(names))
    yield names, pa.array([b""] * len(names)), totals
    hashes, pairs = block.keys(_language_hashes(names))
    linked = block.joined & may_hold(frequent, pairs)
    at, state = np.flatnonzero(may_hold(frequent, hashes)), block.language.astype(np.int64)
    for level in range(1, MAX_WORDS + 1):
        arcs = state[at] * len(text) + word[at + level - 1]
        _, first, number, weights = np.unique(arcs, return_index=True, return_inverse=True, return_counts=True)
        begins = at[first]
        spelled = [text.take(pa.array(word[begins + k])) for k in range(level)]
        yield (names.take(pa.array(block.language[begins])),
               pc.binary_join_element_wise(*spelled, b" ") if level > 1 else spelled[0], weights)
        state = np.zeros(len(word), dtype=np.int64)
        state[at] = number
        at = at[at + level < len(word)]
        at = at[linked[at + level - 1]]


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to MAX_WORDS words with at least ``min_count`` occurrences.

    ``texts`` has the columns text and lang.  The empty phrase counts all words.
    """
    frequent = _frequent_keys(texts, min_count)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names in _blocks(batch):
                for languages, phrases, weights in _automaton(block, names, frequent.value):
                    yield pa.RecordBatch.from_arrays([languages, phrases.cast(pa.string()), pa.array(weights)],
                                                     ["lang", "phrase", "n"])

    return (texts.mapInArrow(build, "lang STRING, phrase STRING, n LONG").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _part(words: Column, start: int, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _parts_of(phrase_size: int, words: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    return F.array(*(_part(words, start, length) for length in range(2, phrase_size)
                     for start in range(1, phrase_size - length + 2)))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that hold together best.

    Returns (lang, rank, phrase, a, l, r, n, score): the occurrences of the
    phrase, of its two parts at the weakest cut, and of all words.  The score is
    SCALE * a / (l + r), rounded down.  A phrase that mostly occurs within a
    longer one is left out.  A null text has no words; a null language is its
    own, NO_LANGUAGE.  Tables without frequent phrases give no rows.
    """
    texts = documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                             F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"))
    counts = settle(phrase_counts(texts))
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").withColumn("_words", words).withColumn("_size", F.size("_words"))

    longer = [F.when(F.col("_size") == size, _parts_of(size, F.col("_words"))) for size in range(3, MAX_WORDS + 1)]
    covered = (phrases.where("_size > 2").select("lang", "n", F.explode(F.coalesce(*longer)).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("_longer")))
    exact = "CAST({} AS DECIMAL(20, 0))".format
    kept = (phrases.join(covered, ["lang", "phrase"], "left")
            .where(f"_longer IS NULL OR {exact('_longer')} * 100 < {exact('n')} * {COVERED_PERCENT}"))

    cuts = F.filter(F.array(*(F.struct(F.lit(k).alias("cut"), _part(F.col("_words"), 1, k).alias("left"),
                                       _part(F.col("_words"), k + 1, MAX_WORDS).alias("right"))
                              for k in range(1, MAX_WORDS))), lambda cut: cut["cut"] < F.col("_size"))
    weights = {side: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
               for side, name in (("left", "l"), ("right", "r"))}
    scored = (kept.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
              .join(weights["left"], ["lang", "left"]).join(weights["right"], ["lang", "right"])
              .withColumn("score", F.expr(f"{exact('a')} * {SCALE} div ({exact('l')} + {exact('r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_weakest"))
              .select("lang", "phrase", "a", "_weakest.l", "_weakest.r", "_weakest.score"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def collocations_from(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language over all documents."""
    return collocations(table.read(spark, folder, "documents"))
