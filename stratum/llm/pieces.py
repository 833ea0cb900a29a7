"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The library normalises a text and names the pieces; the merges are done here,
for many words at once.  Symbols of all words lie in one flat array.  Every
round finds the best pair of each word and merges it from the left, then the
array closes up, until no word has a pair left.

A word is a run of characters whose neighbours stand side by side in some
piece of the vocabulary.  No piece reaches across any other border, so words
are encoded on their own, and equal words only once per block of text.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table

MODEL_FILE = "piece_bpe_32k.model"
BLOCK_CHARS = 1 << 19
LONG_WORD = 1 << 12  # symbols; longer words are merged one pair at a time from a queue
_NONE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000


class PieceEncoder:
    """The merges of one model.

    A symbol is a piece's id, or the vocabulary size plus the code point for a
    character that is no piece; such a character ends up as its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._library = library = SentencePieceProcessor(model_proto=model)
        self._size = library.vocab_size()
        names = library.id_to_piece(list(range(self._size)))
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(self._size)]
        self._bytes = np.array([i for i in range(self._size) if library.is_byte(i)], dtype=np.int32)
        if len(self._bytes) != 256 or any(map(library.is_unused, range(self._size))):
            raise ValueError("only models with byte fallback and without unused pieces are supported")
        self._ids = {name: i for i, name in enumerate(names) if not special[i]}
        self._score = {name: library.get_score(i) for name, i in self._ids.items()}
        self._read_characters()
        self._read_pairs()

    def _symbol(self, text: str) -> int | None:
        return self._ids.get(text, self._size + ord(text) if len(text) == 1 else None)

    def _read_characters(self) -> None:
        """Which characters may stand side by side within a piece, and the symbol of each character."""
        inner = {name[k:k + 2] for name in self._ids for k in range(len(name) - 1)}
        characters = sorted({c for pair in inner for c in pair})
        self._class = np.zeros(_CODE_POINTS, dtype=np.uint16)
        self._class[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self._inner = np.zeros((len(characters) + 1,) * 2, dtype=bool)
        for left, right in inner:
            self._inner[self._class[ord(left)], self._class[ord(right)]] = True
        self._first = np.arange(_CODE_POINTS, dtype=np.int32) + self._size
        for name, i in self._ids.items():
            if len(name) == 1:
                self._first[ord(name)] = i

    def _read_pairs(self) -> None:
        """All pairs of symbols that make a piece, with the piece and its rank; equal scores share a rank.

        Several pairs of one rank may be merged in one round only if no merge
        can bring up a pair of that rank or a better one.
        """
        places = {score: rank for rank, score in enumerate(sorted(set(self._score.values()), reverse=True))}
        shared = Counter(self._score.values())
        repeatable = np.array([shared[score] == 1 for score in places])
        pairs = {}
        for name, score in self._score.items():
            for k in range(1, len(name)):
                halves = name[:k], name[k:]
                left, right = map(self._symbol, halves)
                if left is None or right is None:
                    continue
                pairs[left << 32 | right] = (places[score], self._ids[name])
                for half in halves:
                    if score >= self._score.get(half, score + 1):
                        repeatable[places[self._score[half]]] = False
        keys = sorted(pairs)
        self._keys = np.array(keys, dtype=np.int64)
        # The last entry stands for "no pair".
        self._rank = np.array([pairs[key][0] for key in keys] + [_NONE], dtype=np.int32)
        self._merged = np.array([pairs[key][1] for key in keys] + [-1], dtype=np.int32)
        self._repeatable = repeatable

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys, key)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == key, at, len(self._keys)) if len(self._keys) else at

    def _merge_from_queue(self, symbols: np.ndarray) -> np.ndarray:
        """One word, best pair first and leftmost of equals, in time n log n."""
        symbols, n = symbols.tolist(), len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = {int(key): (int(rank), int(piece)) for key, rank, piece in zip(self._keys, self._rank, self._merged)}
        queue = []

        def offer(at: int) -> None:
            if 0 <= at and after[at] < n:
                left, right = symbols[at], symbols[after[at]]
                if found := pairs.get(left << 32 | right):
                    heapq.heappush(queue, (found[0], at, left, right, found[1]))

        for at in range(n - 1):
            offer(at)
        while queue:
            _, at, left, right, piece = heapq.heappop(queue)
            if symbols[at] != left or after[at] >= n or symbols[after[at]] != right:
                continue
            gone = after[at]
            symbols[at], symbols[gone], after[at] = piece, -1, after[gone]
            if after[gone] < n:
                before[after[gone]] = at
            offer(before[at])
            offer(at)
        return np.array([s for s in symbols if s >= 0], dtype=np.int32)

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word; returns the symbols left and the start of each word (with the end)."""
        n_words, lengths = len(starts) - 1, np.diff(starts)
        word = np.repeat(np.arange(n_words), lengths)
        done = []
        for k in np.flatnonzero(lengths > LONG_WORD):
            merged = self._merge_from_queue(symbols[starts[k]:starts[k + 1]])
            done.append((np.full(len(merged), k), merged))
        short = (lengths <= LONG_WORD)[word]
        symbols, word = symbols[short], word[short]
        pair = np.full(len(symbols), len(self._keys))
        same = np.flatnonzero(word[1:] == word[:-1])
        pair[same] = self._pair(symbols[same], symbols[same + 1])
        while len(symbols):
            rank = self._rank[pair]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            finished = best == _NONE
            done.append((word[finished], symbols[finished]))
            hits = np.flatnonzero((rank == best) & ~finished)
            # Of overlapping pairs every other one counts, from the left.
            order = np.arange(len(hits))
            overlap = np.diff(hits, prepend=-2) == 1
            take = (order - np.maximum.accumulate(np.where(overlap, 0, order))) % 2 == 0
            take &= self._repeatable[rank[hits]] | (np.diff(word[hits], prepend=-1) != 0)
            hits = hits[take]
            symbols[hits] = self._merged[pair[hits]]
            stays, changed = ~finished, np.zeros(len(symbols), dtype=bool)
            stays[hits + 1] = False
            changed[hits] = True
            changed[hits[hits > 0] - 1] = True
            symbols, word, pair, changed = symbols[stays], word[stays], pair[stays], np.flatnonzero(changed[stays])
            inside = changed[changed < len(word) - 1]
            inside = inside[word[inside] == word[inside + 1]]
            pair[changed] = len(self._keys)
            pair[inside] = self._pair(symbols[inside], symbols[inside + 1])
        words, symbols = (np.concatenate(column) for column in zip(*done)) if done else (word, symbols)
        order = np.argsort(words, kind="stable")
        return symbols[order], np.searchsorted(words[order], np.arange(n_words + 1))

    def _spell(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids instead of symbols: a character that is no piece becomes its UTF-8 bytes."""
        strange = np.flatnonzero(symbols >= self._size)
        if not len(strange):
            return symbols, starts
        spelled = [chr(c).encode() for c in (symbols[strange] - self._size).tolist()]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[strange] = [len(data) for data in spelled]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(np.isin(np.arange(len(symbols)), strange), sizes)] = self._bytes[
            np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[starts]

    def _encode_block(self, parts: list[str]) -> list[np.ndarray]:
        data = "".join(parts).encode("utf-32-le")
        codes = np.frombuffer(data, dtype=np.uint32)
        edges = np.cumsum([0, *map(len, parts)])
        kinds = self._class[codes]
        border = np.ones(len(codes) + 1, dtype=bool)
        border[1:-1] = ~self._inner[kinds[:-1], kinds[1:]]
        border[edges] = True
        starts = np.flatnonzero(border)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
            None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        unique = words.dictionary
        bounds = np.frombuffer(unique.buffers()[1], dtype=np.int32, count=len(unique) + 1).astype(np.int64) // 4
        unique_codes = np.frombuffer(unique.buffers()[2], dtype=np.uint32, count=bounds[-1])
        ids, ends = self._spell(*self._merge(self._first[unique_codes], bounds))
        spelled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())).take(words.indices)
        at = spelled.offsets.to_numpy()[np.searchsorted(starts, edges)]
        found = spelled.values.to_numpy()
        return [found[a:b] for a, b in zip(at, at[1:])]

    def _parts(self, text: str) -> Iterator[str]:
        """A text in pieces of about a block, cut only where no word is."""
        start = 0
        while start < len(text):
            end = start + BLOCK_CHARS
            while end < len(text) and self._inner[self._class[ord(text[end - 1])], self._class[ord(text[end])]]:
                end += 1
            yield text[start:end]
            start = end

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text, in order."""
        if any(len(text) > BLOCK_CHARS for text in texts):
            yield from self._encode_long(texts)
            return
        normal = self._library.normalize(texts)
        yield from self._encode_block(normal) if any(normal) else (np.zeros(0, np.int32) for _ in texts)

    def _encode_long(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            parts = self._parts(self._library.normalize(text))
            yield np.concatenate([np.zeros(0, np.int32), *(self._encode_block([part])[0] for part in parts)])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._library.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One per Python worker, kept from task to task."""
    return PieceEncoder(model)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about BLOCK_CHARS bytes of text, so that memory does not follow the batch size."""
    for batch in batches:
        sizes = np.cumsum(table.byte_lengths(batch.column("text"))) // BLOCK_CHARS
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        ids = list(encoder.encode(block.column("text").to_pylist()))
        ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))],
            ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [row or [] for row in batch.column("ids").to_pylist()]
        yield batch.append_column("decoded", pa.array(encoder.decode(ids), pa.string()))


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
           decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of every text, and with ``decoded`` the text that the ids stand for.

    A null or empty text has no ids.  Names of control pieces in a text are
    ordinary text, and no begin or end ids are added.  Rows keep their number
    and ids, repeated or null.  An empty table gives an empty one.
    """
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        found = _encoded(batches, encoder)
        return _decoded(found, encoder) if decoded else found

    return table.texts(documents, id_column, text_column).mapInArrow(
        run, "doc_id LONG, ids ARRAY<INT>" + ", decoded STRING" * decoded)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` stands for; null ids stand for an empty text."""
    model = _read(model_file)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: _decoded(batches, piece_encoder(model)), f"{columns}, decoded STRING")


def digests(decoded: DataFrame) -> DataFrame:
    """Number of ids, and the SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip_from(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again, as digests to compare with the texts."""
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return digests(encode(table.read(spark, folder, "documents"), model_file, decoded=True))
