"""Repeated strings of 400 bytes, found by refining suffix buckets with bucket pointers.

A suffix array sorts all suffixes of a corpus.  To find strings of a fixed
length it is enough to know which suffixes share a bucket, and buckets are
refined as in Schuermann and Stoye's bucket-pointer refinement (2007): a
bucket of suffixes with a common start is split by the buckets of the same
suffixes at a later offset.  Starting from single bytes, every step reuses the
buckets of the one before, and ten steps reach 400 bytes.  Bucket pointers
are 64-bit hashes of such pairs, so each task refines its own texts and
buckets still agree across the corpus.

Only few suffixes need to be compared across the corpus.  Each string of 400
bytes is represented by the first 300-byte string within it whose bucket is
smallest.  Neighbouring strings mostly share theirs, which makes them a unit:

1. Units whose 300-byte bucket occurs once hold no repeats.  Nearly all end
   here.
2. Units that agree in full with another are repeated throughout.
3. The remaining units, at the edges of repeats, are compared string by string.

Every step counts buckets with partial sums before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import scan, table
from stratum.llm.bits import bit_table, may_hold
from stratum.llm.steps import settle

LENGTH = 400
ANCHOR = 300
SLICE_BYTES = 1 << 17  # keeps the arrays of a slice within a core's cache
# New length, length of the buckets it is made of, and the offset of the later one.
REFINEMENTS = ((2, 1, 1), (4, 2, 2), (8, 4, 4), (16, 8, 8), (32, 16, 16), (64, 32, 32), (128, 64, 64),
               (256, 128, 128), (ANCHOR, 256, ANCHOR - 256), (LENGTH, ANCHOR, LENGTH - ANCHOR))
_FIRST = np.random.default_rng(40_013).integers(1, 1 << 63, 256, dtype=np.uint64)
_LATER = np.uint64(0xD6E8FEB86659FD93)


def _pair(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bucket of two neighbouring buckets."""
    out = first ^ (first >> np.uint64(32))
    out *= _LATER
    out += later
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the strings of 300 and of 400 bytes at every position of ``data``."""
    before, known = None, _FIRST[data]
    for length, _, offset in REFINEMENTS:
        n = max(0, len(data) - length + 1)
        before, known = known, _pair(known[:n], known[offset:offset + n])
    return before, known


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours (van Herk's two running minima over blocks)."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


class Units:
    """Runs of neighbouring 400-byte strings of one slice with the same representative.

    ``first`` and ``last`` are the outer start positions of each run, ``row``
    the text it lies in, ``anchor`` the bucket of the representative, and
    ``whole`` the bucket of all that the run covers.
    """

    def __init__(self, texts: scan.TextSlice):
        short, self.strings = buckets(texts.data)
        n = len(self.strings)
        # Equal strings pick the same place, the first among equal upper halves of the bucket.
        ranked = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
        chosen = (_window_minima(ranked, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64) if n else ranked
        starts = np.ones(n, dtype=bool)
        starts[1:] = chosen[1:] != chosen[:-1]
        starts[texts.bounds[texts.bounds < n]] = True
        first = np.flatnonzero(starts)
        row = np.searchsorted(texts.bounds, first, "right") - 1
        last = np.minimum(np.append(first[1:], n) - 1, texts.bounds[row + 1] - LENGTH)
        whole = last >= first
        self.first, self.last, self.row = first[whole], last[whole], row[whole]
        self.anchor = short[chosen[self.first]] if n else short[:0]
        # A run has at most 101 starts, so its first and last string overlap and cover it.
        self.whole = scan.mix(_pair(self.strings[self.first], self.strings[self.last])
                              + (self.last - self.first).astype(np.uint64))


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan.slices(batch.column("text"), SLICE_BYTES):
            units = Units(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(units.anchor.view(np.int64)), pa.array(units.whole.view(np.int64))], ["anchor", "whole"])


def _emit_repeated_units(repeated):
    """Place of every unit that may occur elsewhere as a whole."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in scan.slices(batch.column("text"), SLICE_BYTES):
                units = Units(part)
                k = np.flatnonzero(may_hold(repeated.value, units.whole))
                row = units.row[k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(units.whole[k].view(np.int64)), batch.column("doc_id").take(pa.array(part.first + row)),
                     pa.array((units.first[k] - part.bounds[row]).astype(np.int32)),
                     pa.array((units.last[k] - part.bounds[row]).astype(np.int32))],
                    ["whole", "doc_id", "first", "last"])
    return emit


def _emit_strings(keys, by: str):
    """Bucket and place of every string of the units whose ``by`` ("anchor" or "whole") may be in a bit table."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in scan.slices(batch.column("text"), SLICE_BYTES):
                units = Units(part)
                k = np.flatnonzero(may_hold(keys.value, getattr(units, by)))
                lengths = units.last[k] - units.first[k] + 1
                at = np.arange(lengths.sum()) + np.repeat(units.first[k] - np.cumsum(lengths) + lengths, lengths)
                row = np.repeat(units.row[k], lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(units.strings[at].view(np.int64)),
                     batch.column("doc_id").take(pa.array(part.first + row)),
                     pa.array((at - part.bounds[row]).astype(np.int32))], ["string", "doc_id", "first"])
    return emit


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(doc_id, first, last): start positions of strings of 400 bytes that also start anywhere else."""
    units = (texts.mapInArrow(_emit_anchors, "anchor LONG, whole LONG").groupBy("anchor", "whole")
             .agg(F.count(F.lit(1)).alias("units")))
    shared = units.groupBy("anchor").agg(F.sum("units").alias("all")).where(F.col("all") > 1)
    units = settle(units.join(shared, "anchor").select("anchor", "whole", "units"))
    repeated, edges = units.where("units > 1").select("whole"), units.where("units = 1")

    def places(emit, keys: DataFrame, column: str, *parameters: str) -> DataFrame:
        return texts.mapInArrow(emit(bit_table(keys.select(F.col(column).alias("key"))), *parameters), SCHEMAS[emit])

    throughout = places(_emit_repeated_units, repeated, "whole").join(repeated, "whole")
    # Strings at the edges of repeats are looked up among all strings around the same anchors.
    again = (places(_emit_strings, edges, "anchor", "anchor").groupBy("string").agg(F.count(F.lit(1)).alias("places"))
             .where("places > 1").select("string"))
    at_edges = places(_emit_strings, edges, "whole", "whole").join(again, "string")
    return (throughout.select("doc_id", "first", "last")
            .union(at_edges.select("doc_id", "first", F.col("first").alias("last"))))


SCHEMAS = {_emit_repeated_units: "whole LONG, doc_id LONG, first INT, last INT",
           _emit_strings: "string LONG, doc_id LONG, first INT"}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, firsts, lasts in zip(*batch.columns):
            data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            if firsts.is_valid:
                np.add.at(change, firsts.values.to_numpy(), 1)
                np.add.at(change, lasts.values.to_numpy() + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ((),) * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of 400 bytes found at two or more places of the corpus.

    Places may overlap and may be in one text; strings never cross texts.
    All are judged on the texts as given, and every occurrence goes.  Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the
    remaining bytes, which may begin or end inside a character.  Null texts
    count as empty.  A row without an id counts as a place, and keeps its text.
    Rows that repeat an id must have distinct ids to be cut rightly; with equal
    texts they are.
    """
    texts = table.texts(documents, id_column, text_column)
    found = repeated_strings(texts).groupBy("doc_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    return (table.with_findings(texts, found).select("doc_id", "text", "firsts", "lasts")
            .mapInArrow(_cut, "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY"))


def repeated_strings_from(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document, and the SHA-256 of the bytes kept."""
    cut = remove_repeated_strings(table.read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
