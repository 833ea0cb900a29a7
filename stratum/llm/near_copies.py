"""Near duplicates by a Jaccard join on five-word shingles, with T-occurrence search.

Two documents link when their shingle sets overlap by 80 % of their union, so
each shares at least four fifths of its own shingles with the other.  The join
narrows the corpus down with that bound and loses no link:

1. Documents with more than a fifth of shingles that occur in no other text
   drop out.  Two fifths of all hash values are enough to tell that of most.
2. The rest are counted in full.  Of two linked documents' shingles, rarest
   first, the leading fifth must share one; documents that do form clusters.
3. Within a cluster, each document searches the inverted lists of its
   shingles by DivideSkip (Li, Lu and Lu, ICDE 2008): short lists are merged,
   long ones only probed, and documents that reach the needed overlap link.
   A large cluster is searched block against block, each in a task of its own.

Equal texts count as one throughout, and only links that join two parts of a
cluster are written, so a group of copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm import scan, table
from stratum.llm.bits import with_membership
from stratum.llm.steps import freeing_shuffles, settle
from stratum.operators.components import components

SHINGLE = 5
PERCENT = 80
SAMPLED = np.uint64(2 * (1 << 64) // 5)  # hash values below this are counted in the first step
BLOCK_SHINGLES = 2_000_000
PROBE_COST = 0.02  # of a long list, against merging it; the tuning constant of DivideSkip


def _text_keys(found: scan.Words) -> np.ndarray:
    """One hash for the word sequence of each row; 0 for rows without words."""
    place = np.arange(len(found.hashes)) - np.repeat(found.rows[:-1], np.diff(found.rows))
    sums = np.zeros(len(place) + 1, dtype=np.uint64)
    np.cumsum(scan.mix(found.hashes ^ scan.mix(place.astype(np.uint64) + np.uint64(1))), out=sums[1:])
    return scan.mix(sums[found.rows[1:]] - sums[found.rows[:-1]])


def _shingles(found: scan.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle, repeats included; a short row has its word sequence as the only one."""
    whole = np.flatnonzero(scan.whole_runs(found, SHINGLE))
    row = found.row_of()[whole]
    count = np.diff(found.rows)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    return (np.concatenate((scan.runs(found.hashes, SHINGLE)[whole], _text_keys(found)[short])),
            np.concatenate((row, short)))


def _distinct(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[fresh], row[fresh]


def _emit_sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan.slices(batch.column("text")):
            found = scan.words(part, fold=True)
            keys, row = _shingles(found)
            low = keys < SAMPLED
            keys, row = _distinct(keys[low], row[low])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(_text_keys(found)[row].view(np.int64))], ["key", "text_key"])


def _emit_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan.slices(batch.column("text")):
            found = scan.words(part, fold=True)
            _, row = _distinct(*_shingles(found))
            n = len(part.bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, n), pa.array(_text_keys(found).view(np.int64)),
                 pa.array(np.bincount(row, minlength=n))], ["doc_id", "text_key", "n_shingles"])


def _emit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan.slices(batch.column("text")):
            keys, row = _distinct(*_shingles(scan.words(part, fold=True)))
            n = len(part.bounds) - 1
            ends = np.searchsorted(row, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, n),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))],
                ["doc_id", "shingles"])


class InvertedLists:
    """Which documents of a block hold each shingle; lists are sorted by document."""

    def __init__(self, sets: list[np.ndarray]):
        keys = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(keys, kind="stable")
        self.owner = owner[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.first = np.append(self.first, len(keys))
        self.sizes = np.array([len(s) for s in sets])

    def search(self, shingles: np.ndarray) -> np.ndarray:
        """The documents whose overlap with ``shingles`` makes a link."""
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        at = at[self.keys[at] == shingles]
        needed = -(-PERCENT * len(shingles) // 100)
        if len(at) < needed:
            return at[:0]
        starts, ends = self.first[at], self.first[at + 1]
        order = np.argsort(ends - starts, kind="stable")
        starts, ends = starts[order], ends[order]
        longest = int(ends[-1] - starts[-1])
        n_long = min(needed - 1, int(needed / (PROBE_COST * np.log2(longest + 1) + 1)))
        split = len(at) - n_long
        lengths = ends[:split] - starts[:split]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        merged, count = np.unique(self.owner[np.repeat(starts[:split], lengths) + inside], return_counts=True)
        fits = (count >= needed - n_long) & (100 * self.sizes[merged] >= PERCENT * len(shingles))
        merged, count = merged[fits], count[fits]
        if len(merged):
            for a, b in zip(starts[split:], ends[split:]):
                members = self.owner[a:b]
                place = np.minimum(np.searchsorted(members, merged), b - a - 1)
                count = count + (members[place] == merged)
        return merged[100 * count >= PERCENT * (len(shingles) + self.sizes[merged] - count)]


def _search_cell(table_: pa.Table) -> pa.Table:
    """Links between two blocks of a cluster, or within one, that join parts not yet joined."""
    ids = table_["doc_id"].to_numpy()
    sets = [np.asarray(s.values) for s in table_["shingles"].combine_chunks()]
    indexed = np.flatnonzero(table_["block"].to_numpy() == table_["right"].to_numpy())
    asking = np.flatnonzero(table_["block"].to_numpy() == table_["left"].to_numpy())
    links = []
    if len(indexed) and len(asking):
        lists = InvertedLists([sets[k] for k in indexed])
        parent = np.arange(len(ids))

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = parent[parent[k]]
                k = parent[k]
            return k
        for k in asking:
            for other in indexed[lists.search(sets[k])]:
                a, b = root(k), root(other)
                if a != b:
                    parent[a] = b
                    links.append((ids[k], ids[other]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _candidates(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, shingles) of one document per text that may have a link."""
    sampled = texts.mapInArrow(_emit_sampled, "key LONG, text_key LONG")
    alone = (sampled.groupBy("key").agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("last"))
             .where("text_key = last").groupBy("text_key").agg(F.count(F.lit(1)).alias("alone")))
    first = profiles.where("n_shingles > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    kept = settle(
        first.join(alone, "text_key", "left")
        .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - PERCENT) * F.col("n_shingles"))
        .where("doc_id IS NOT NULL").select("doc_id", "n_shingles"))
    wanted = with_membership(texts, "doc_id", kept.select("doc_id"), "wanted").where("wanted").select("doc_id", "text")
    return settle(wanted.mapInArrow(_emit_sets, "doc_id LONG, shingles ARRAY<LONG>").join(kept, "doc_id"))


def _leading_shared(sets: DataFrame) -> DataFrame:
    """(doc_id, key) of shared shingles among the leading fifth of every document, rarest first."""
    rows = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("key"))
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = rows.join(counts, "key")
    by_rarity = Window.partitionBy("doc_id").orderBy("documents", "key")
    every = Window.partitionBy("doc_id")
    # Shingles of one document only would come first, and are not in these rows.
    lead = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100) + 1
            - (F.col("n_shingles") - F.count(F.lit(1)).over(every)))
    return (shared.withColumn("lead", lead).withColumn("place", F.row_number().over(by_rarity))
            .where("place <= lead").select("doc_id", "key"))


def _groups(links: DataFrame) -> DataFrame:
    """(node, component) for every document that has a link (a, b)."""
    links = settle(links)
    with freeing_shuffles(links.sparkSession):
        return components(links.select(F.explode(F.array("a", "b")).alias("node")), links)


def _links(sets: DataFrame) -> DataFrame:
    """(a, b) for enough links to connect every group of near copies."""
    leading = _leading_shared(sets)
    hubs = leading.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    spokes = leading.join(hubs, "key").select(F.col("doc_id").alias("a"), "b").distinct()
    clusters = _groups(spokes)
    members = sets.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
    blocks = (members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
              .select("component", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    cells = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                     "block", "doc_id", "shingles"))
    return cells.groupBy("component", "left", "right").applyInArrow(_search_cell, "a LONG, b LONG")


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Words are runs of bytes other than ASCII white space, with A-Z
    lower-cased.  Returns one row per document: doc_id, n_shingles (distinct)
    and component_id, the smallest doc_id of its group.  A text of one to four
    words has that sequence as its only shingle.  Null and empty texts have
    none and stand alone.  Repeated rows stay repeated.  A row without an id
    joins the group of equal texts and has a null component if none has an id.
    """
    texts = table.texts(documents, id_column, text_column)
    profiles = settle(texts.mapInArrow(_emit_profiles, "doc_id LONG, text_key LONG, n_shingles LONG"))
    groups = _groups(_links(_candidates(texts, profiles)))
    firsts = profiles.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("node"))
    firsts = firsts.join(groups, "node", "left").select("text_key", F.coalesce("component", "node").alias("component_id"))
    worded = profiles.where("n_shingles > 0").join(firsts, "text_key")
    return (worded.select("doc_id", "n_shingles", "component_id")
            .union(profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group, the one with the smallest id; columns unchanged."""
    gone = near_copies(documents).where("doc_id != component_id").select("doc_id")
    return table.without(documents, gone)


def near_copies_from(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_copies(table.read(spark, folder, "documents"))
