"""Benchmark decontamination with an Aho-Corasick automaton over normalised test items.

Every run of 10 words of a benchmark item is a pattern.  One automaton holds
all patterns and reads each text once; a hit is traced back to the words, and
so to the characters, of the original text.

The benchmark is split into blocks by the hash of the item, and a task holds
the automaton of one block at a time.  The text of up to ``PASS_BYTES`` of items
is broadcast at once.  A larger benchmark is searched in several passes over
the documents, each of which adds to what the one before found, so neither the
driver nor a task ever holds more of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table
from stratum.llm.steps import settle

WINDOW = 10
BLOCK_BYTES = 1 << 18
PASS_BYTES = 1 << 26

# Lower-cases A-Z and turns every other ASCII byte that is neither letter nor digit into a space.
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _patterns(items: list[tuple[object, str]]) -> dict[str, list[str]]:
    """Every pattern of a block with the ids of its items.  Bytes are kept as characters below 256."""
    found: dict[str, set[str]] = {}
    for item_id, text in items:
        words = normalised_words(text)
        for k in range(max(1, len(words) - WINDOW + 1) if words else 0):
            pattern = b" " + b" ".join(words[k:k + WINDOW]) + b" "
            found.setdefault(pattern.decode("latin-1"), set()).add(str(item_id))
    return {pattern: sorted(ids) for pattern, ids in found.items()}


def _automaton(patterns: dict[str, list[str]]):
    import ahocorasick
    machine = ahocorasick.Automaton()
    for pattern, ids in patterns.items():
        machine.add_word(pattern, (pattern.count(" ") - 1, ids))
    machine.make_automaton()
    return machine


def _spans(original: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans, in the original text, of maximal runs of hit words."""
    places = [m.span() for m in _WORD.finditer(original.translate(_NORMAL))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    chars = np.cumsum(np.frombuffer(original, dtype=np.uint8) & 0xC0 != 0x80)
    before = lambda at: int(chars[at - 1]) if at else 0
    return [{"start": before(places[a][0]), "end": before(places[b - 1][1])} for a, b in zip(edges[::2], edges[1::2])]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_HITS = pa.list_(pa.list_(pa.int64()))
_CARRIED = "doc_id LONG, text STRING, hits ARRAY<ARRAY<LONG>>, items ARRAY<STRING>"
_SCHEMA = "doc_id LONG, n_words LONG, n_hit LONG, items ARRAY<STRING>, spans ARRAY<STRUCT<start: INT, end: INT>>"


def _line(text: bytes) -> str:
    """The words of a text with one space around each, bytes kept as characters below 256."""
    return " " + b" ".join(text.translate(_NORMAL).split()).decode("latin-1") + " "


def _hit_words(line: str, found: list[tuple[int, int]]) -> np.ndarray:
    """Which words of a line lie in any hit (position of its last character, number of words)."""
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
    ends, sizes = np.array(found).T
    last = np.searchsorted(gaps, ends)
    change = np.bincount(last - sizes, minlength=len(gaps)) - np.bincount(last, minlength=len(gaps))
    return np.cumsum(change)[:-1] > 0


def _search(lines: list[str], blocks: Iterator, found: list[list], items: list[set]) -> None:
    """Add the hits of every automaton to what was found in each line."""
    for machine in blocks:
        for row, line in enumerate(lines):
            for end, (size, ids) in machine.iter(line):
                found[row].append((end, size))
                items[row].update(ids)


def _scanner(blocks, last: bool):
    """One pass over the documents; all but the last hand on the texts with what was found so far."""
    held = {}  # the automaton last used, by block

    def machines() -> Iterator:
        for number, block in enumerate(blocks.value):
            if number not in held:
                held.clear()  # freed before the next is built
                held[number] = _automaton(_patterns(block))
            yield held[number]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            originals = [text.as_py().encode() for text in batch.column(1)]
            lines = [_line(text) for text in originals]
            if batch.num_columns > 2:
                found, items = batch.column(2).to_pylist(), [set(ids) for ids in batch.column(3).to_pylist()]
            else:
                found, items = [[] for _ in lines], [set() for _ in lines]
            _search(lines, machines(), found, items)
            if not last:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(found, _HITS),
                     pa.array([sorted(ids) for ids in items], pa.list_(pa.string()))],
                    ["doc_id", "text", "hits", "items"])
                continue
            rows = []
            for doc_id, original, line, hits, ids in zip(batch.column(0).to_pylist(), originals, lines, found, items):
                hit = _hit_words(line, hits) if hits else np.zeros(0, dtype=bool)
                rows.append((doc_id, line.count(" ") - 1 if line.strip() else 0, int(hit.sum()), sorted(ids),
                             _spans(original, hit) if hits else []))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((),) * 5,
                (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), _SPANS))],
                ["doc_id", "n_words", "n_hit", "items", "spans"])
    return scan


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
                   block_bytes: int = BLOCK_BYTES, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """What every document shares with benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Ten consecutive words of an item that occur in a document,
    or all words of a shorter item, are a hit.

    Returns doc_id, n_words, n_hit (words inside any hit), items (ids of the
    items hit, sorted as strings) and spans (runs of hit words, as character
    offsets in the original text).  Null and empty texts have no words, and as
    items they hit nothing.  Items without an id are searched under the name
    "None".  Repeated rows stay repeated.
    """
    spark = documents.sparkSession
    items = (benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"))
             .where("text IS NOT NULL").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count, at_once = -(-size // block_bytes) or 1, max(1, pass_bytes // block_bytes)
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(count)))
    found = table.texts(documents, id_column, text_column)
    for first in range(0, count, at_once):
        blocks: list[list[tuple]] = [[] for _ in range(first, min(first + at_once, count))]
        for item, text, block in numbered.where(F.col("block").between(first, first + at_once - 1)).collect():
            blocks[block - first].append((item, text))
        last = first + at_once >= count
        found = found.mapInArrow(_scanner(spark.sparkContext.broadcast(blocks), last), _SCHEMA if last else _CARRIED)
        if not last:
            found = settle(found)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a hit, columns unchanged."""
    return table.without(documents, benchmark_hits(documents, benchmark).where("n_hit > 0").select("doc_id"))


def contaminated_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages, and a digest of the items they come from."""
    hits = benchmark_hits(table.read(spark, folder, "documents"), table.read(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
