"""Repeated passages of 13 words, found through difference-cover anchors.

Word positions whose remainder modulo 7 is 0, 1 or 3 form a difference cover:
for any two positions there is a shift below 7 that takes both onto cover
positions.  Two equal runs of 13 words therefore hold an equal run of 7 words
that starts on a cover position in both, and only such runs are hashed
corpus-wide.  A first scan counts them; a second extends every anchor that
occurs in several documents to the runs of 13 words around it, and only those
are compared exactly.

Each step groups by hash with partial sums before the shuffle, so a passage
that a third of all documents share arrives as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import scan, table
from stratum.llm.bits import bit_table, may_hold

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


def _cover_positions(found: scan.Words) -> np.ndarray:
    place = np.arange(len(found.hashes)) - np.repeat(found.rows[:-1], np.diff(found.rows))
    return np.isin(place % PERIOD, COVER)


def _anchors(found: scan.Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every anchor of a slice."""
    at = np.flatnonzero(_cover_positions(found) & scan.whole_runs(found, ANCHOR))
    return at, scan.runs(found.hashes, ANCHOR)[at]


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in scan.slices(batch.column(1)):
            found = scan.words(part)
            at, keys = _anchors(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[part.first + found.row_of()[at]])], ["key", "doc_id"])


def _emit_windows(shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in scan.slices(batch.column(1)):
                found = scan.words(part)
                at, keys = _anchors(found)
                at = at[may_hold(shared.value, keys)]
                # Every run of 13 words that holds the anchor starts at most PERIOD - 1 words before it.
                near = scan.covered(np.maximum(at - (PERIOD - 1), 0), PERIOD, len(found.hashes))
                start = np.flatnonzero(near & scan.whole_runs(found, WINDOW))
                keys = scan.runs(found.hashes, WINDOW)[start]
                row = found.row_of()[start]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[part.first + row]),
                     pa.array((start - found.rows[row]).astype(np.int32))], ["key", "doc_id", "start"])
    return emit


def repeated_windows(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, start) of every run of 13 words that also starts in a document with a smaller id."""
    texts = table.texts(documents, id_column, text_column).where("doc_id IS NOT NULL")
    anchors = texts.mapInArrow(_emit_anchors, "key LONG, doc_id LONG")
    shared = (anchors.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("key"))
    windows = texts.mapInArrow(_emit_windows(bit_table(shared)), "key LONG, doc_id LONG, start INT")
    firsts = (windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("key", "first"))
    return windows.join(firsts, "key").where("doc_id > first").select("doc_id", "start")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by the windows of each row (doc_id, text, starts)."""
    for batch in batches:
        rows = []
        for doc_id, text, starts in zip(*(batch.column(k) for k in range(3))):
            kept = (text.as_py() or "").encode().split()
            n = len(kept)
            if starts.is_valid:
                gone = scan.covered(starts.values.to_numpy().astype(np.int64), WINDOW, n)
                kept = [kept[k] for k in np.flatnonzero(~gone)]
            rows.append((doc_id.as_py(), n, n - len(kept), b" ".join(kept).decode()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ((),) * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Cut from every text the words of passages that an earlier document already has.

    Words are maximal runs of bytes other than ASCII white space.  A word goes
    if it lies in a run of 13 words that also starts in a document with a
    smaller id; runs are judged on the texts as given, so what stays may still
    hold repeats shorter than 13 words.

    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    space.  A null or empty text has no words.  A passage repeated only within
    one document stays, as do passages of rows that repeat an id.  Rows
    without an id keep their text whole and are never a source of repeats.
    """
    starts = (repeated_windows(documents, id_column, text_column).groupBy("doc_id")
              .agg(F.collect_set("start").alias("starts")))
    texts = table.texts(documents, id_column, text_column)
    return (table.with_findings(texts, starts).select("doc_id", "text", "starts")
            .mapInArrow(_cut, "doc_id LONG, n_words LONG, n_removed LONG, text STRING"))


def repeated_passages_from(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and the SHA-256 of the words kept."""
    cut = remove_repeated_passages(table.read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
