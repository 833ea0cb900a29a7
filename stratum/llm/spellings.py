"""Spelling variants: words of a corpus that are one edit apart, and the usual form of each.

Words of one length share a blocked Bloom filter, and the filters are
broadcast.  Every word generates its edits as hashes and probes the filter of
their length, so of the hundreds of strings around a word only those that are
probably words leave the task.  An exact join with the vocabulary removes the
false ones.

Only deletions and replacements are generated: an insertion is a deletion
seen from the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table
from stratum.llm.scan import mix
from stratum.llm.steps import gather, settle

MIN_LENGTH = 7  # code points
MIN_COUNT = 2
FORM_RATIO = 10  # a form is at least so many times as frequent as its variant
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = np.array([ord(c) for c in LOWER] + list(range(0xC0, 0x100)), dtype=np.uint32)

BITS_PER_WORD = 24
MAX_BLOCKS = 1 << 21  # of 64 bits: 16 MB of filters are broadcast at once
LAST_SHARD = 63  # words of this length and longer share a filter
PROBES_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_CODES = np.random.default_rng(41_009).integers(1, 1 << 63, 0x100, dtype=np.uint64)


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, word): every run of at least MIN_LENGTH letters, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"), F.lit(0))
    return (table.texts(documents, id_column, text_column).select("doc_id", F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", UPPER, LOWER).alias("word")))


def with_typing_errors(runs: DataFrame, every: int = 31) -> DataFrame:
    """Leave out one letter of about one word in ``every``, the same ones in every run.

    The checksum of document id and word decides, so the corpus holds known
    errors to find again.
    """
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word"))
    at = F.pmod(F.col("_h"), F.char_length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substr("word", at + 2))
    return (runs.select("word", F.crc32(key).alias("_h"))
            .select(F.when(F.col("_h") % every == 0, shorter).otherwise(F.col("word")).alias("word")))


def vocabulary(words: DataFrame) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= MIN_COUNT) & (F.char_length("word") >= MIN_LENGTH)))


@dataclass(frozen=True)
class Layout:
    """Where the filter of each length begins, how many blocks it has, and which slice of the words it holds."""
    first: np.ndarray
    blocks: np.ndarray
    slices: int
    slice: int

    def place(self, keys: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block and five bits of each key, and whether the key belongs to the slice."""
        block = self.first[shard] + ((keys >> np.uint64(32)) * np.uint64(self.blocks[shard]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(keys), dtype=np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << (keys >> np.uint64(6 * k) & np.uint64(63))
        return block, bits, mix(keys) % np.uint64(self.slices) == self.slice


def layouts(vocabulary: DataFrame) -> list[Layout]:
    """One layout, or several for a vocabulary whose filters are too large for one broadcast."""
    shard = F.least(F.char_length("word"), F.lit(LAST_SHARD)).alias("shard")
    sizes = np.zeros(LAST_SHARD + 1, dtype=np.int64)
    for row in vocabulary.groupBy(shard).count().collect():
        sizes[row["shard"]] = row["count"]
    slices = -(-int(sizes.sum()) * BITS_PER_WORD // (64 * MAX_BLOCKS)) or 1
    blocks = sizes * BITS_PER_WORD // (64 * slices) + 1
    first = np.cumsum(blocks) - blocks
    return [Layout(first, blocks, slices, k) for k in range(slices)]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and code points (one row each) of the words of every length."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, PROBES_AT_ONCE // int(length))
        for part in (rows[k:k + step] for k in range(0, len(rows), step)):
            yield part, codes[starts[part][:, None] + np.arange(length)]


def _powers(length: int) -> np.ndarray:
    out = np.full(length, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _filter(vocabulary: DataFrame, layout: Layout) -> Broadcast:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word")):
                length = codes.shape[1]
                keys = mix((_CODES[codes] * _powers(length)).sum(axis=1, dtype=np.uint64))
                block, bits, mine = layout.place(keys, min(length, LAST_SHARD))
                yield pa.RecordBatch.from_arrays([pa.array(block[mine]), pa.array(bits[mine].view(np.int64))],
                                                 ["block", "bits"])

    blocks = gather(vocabulary.select("word").mapInArrow(place, "block LONG, bits LONG")
                    .groupBy("block").agg(F.bit_or("bits").alias("bits")))
    bits = np.zeros(int(layout.blocks.sum()), dtype=np.uint64)
    bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return vocabulary.sparkSession.sparkContext.broadcast(bits)


def _edits(codes: np.ndarray, layout: Layout, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, position, letter) of the edits that may be words; letter 0 is a deletion.

    Each pair of words comes up once: a replacement puts in a later letter,
    and of equal letters side by side the first is deleted.
    """
    length = codes.shape[1]
    powers = _powers(length)
    terms = _CODES[codes] * powers
    until = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = until[:, -1:]

    def found(keys: np.ndarray, shard: int) -> np.ndarray:
        block, wanted, mine = layout.place(mix(keys), min(shard, LAST_SHARD))
        return np.flatnonzero(mine & (bits[block] & wanted == wanted))

    if length > MIN_LENGTH:
        row, at = np.divmod(found((until - terms + (whole - until) * _INVERSE).ravel(), length - 1), length)
        first = (at == 0) | (codes[row, at] != codes[row, at - 1])
        yield row[first], at[first], np.zeros(first.sum(), dtype=np.uint32)
    step = max(1, PROBES_AT_ONCE // (len(LETTERS) * length))
    width = max(1, PROBES_AT_ONCE // len(LETTERS))
    for start in range(0, len(codes), step):
        for left in range(0, length, width):
            part = np.s_[start:start + step], np.s_[left:left + width]
            rest = (whole[part[0]] - terms[part])[:, :, None]
            keys = rest + _CODES[LETTERS] * powers[part[1]][None, :, None]
            hit, letter = np.divmod(found(keys.ravel(), length), len(LETTERS))
            row, at = np.divmod(hit, rest.shape[1])
            row, at = row + start, at + left
            later = LETTERS[letter] > codes[row, at]
            yield row[later], at[later], LETTERS[letter[later]]


def _candidates(vocabulary: DataFrame, layout: Layout) -> DataFrame:
    """(word, n, other): strings around each word that are probably words too."""
    filters = _filter(vocabulary, layout)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word"), batch.column("n")
            for rows, codes in _by_length(words):
                for row, at, letter in _edits(codes, layout, filters.value):
                    rows_found = pa.array(rows[row])
                    found = words.take(rows_found)
                    others = [word[:k] + (chr(c) if c else "") + word[k + 1:]
                              for word, k, c in zip(found.to_pylist(), at.tolist(), letter.tolist())]
                    yield pa.RecordBatch.from_arrays([found, counts.take(rows_found), pa.array(others, pa.string())],
                                                     ["word", "n", "other"])

    return vocabulary.select("word", "n").mapInArrow(probe, "word STRING, n LONG, other STRING")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, other, n_other): all pairs of words one edit apart, in both directions."""
    probable = reduce(DataFrame.union, [_candidates(vocabulary, layout) for layout in layouts(vocabulary)])
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("n_other"))
    pair = [F.struct(F.col(a).alias("word"), F.col(b).alias("other"), F.col(n).alias("n_other"))
            for a, b, n in (("word", "other", "n_other"), ("other", "word", "n"))]
    return probable.join(known, "other").select(F.inline(F.array(*pair)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the end of the chain of forms.

    Each step goes twice as far as the last.  Counts grow tenfold along a
    chain, so it has at most 18 links and cannot return to its start.
    """
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = settle(roots.join(further, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def _frequent(form_n: Column, n: Column) -> Column:
    return form_n.cast("decimal(38,0)") >= n.cast("decimal(38,0)") * FORM_RATIO


def variants(words: DataFrame) -> DataFrame:
    """Group the spelling variants of a table of word occurrences (one column ``word``).

    Returns (word, n, n_near, form, form_n, root) for every word of at least
    MIN_LENGTH code points and MIN_COUNT occurrences.  ``form`` is the most
    frequent word one edit away (of equals the first in code-point order), if
    it is FORM_RATIO times as frequent; ``root`` follows forms to the last.
    Null and short words are left out; an empty table gives an empty one.
    """
    known = settle(vocabulary(words))
    best = (near_words(known).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("n_other"), F.col("other"))).alias("_best")))
    form = _frequent(-F.col("_best.col1"), F.col("n"))
    found = settle(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("_best.other")).alias("form"),
        F.when(form, -F.col("_best.col1")).alias("form_n")))
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def spelling_variants_from(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants over all documents, with known typing errors put in."""
    return variants(with_typing_errors(letter_runs(table.read(spark, folder, "documents"))))
