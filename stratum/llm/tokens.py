"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

A vocabulary comes as a file of ranks (base64 of the token's bytes, a space,
the rank).  Byte-level models work on characters, so every byte has a
character of its own; the tokenizer is put together from the ranks with that
mapping.  Decoding goes back through the same table, byte by byte, so a
character whose bytes are spread over several tokens comes out whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table

# Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
BATCH_CHARS = 1 << 19
REMEMBERED = 1 << 18  # units that a Python worker keeps: about 100 MB

# What \s means in the split pattern; Python's own \s holds four control characters more.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_UNIT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what lower ranks leave of it."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        k = joined.index(min(joined))
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return parts[0], parts[1]


def merge_rules(ranks: dict[bytes, int]) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Vocabulary and merges, spelled in byte characters, that give the ids of ``ranks``."""
    characters = byte_characters()
    name = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [tuple(name[half] for half in _halves(token, ranks))
              for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return {name[token]: rank for token, rank in ranks.items()}, merges


class UnitEncoder:
    """Encodes units (white space and the visible run after it) and remembers them.

    The split pattern never puts a visible character and the white space after
    it into one piece, so the ids of a text are those of its units in a row.
    Most units repeat, and the library sees each only once in a while.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], pattern: str):
        from tokenizers.models import BPE
        self._model = BPE(vocab=vocabulary, merges=merges)
        self._pieces = regex.compile(pattern.replace(r"[^\s", f"[^{_WHITE}").replace(r"\s", f"[{_WHITE}]")
                                     .replace(r"\S", f"[^{_WHITE}]"))
        self._characters = dict(enumerate(byte_characters()))
        self._sizes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        self._sizes[list(vocabulary.values())] = [len(name) for name in vocabulary]
        self._known: dict[str, bytes] = {}

    def _encode(self, unit: str) -> bytes:
        """The ids of one unit, 32 bits each."""
        spelled = (piece.encode().decode("latin-1").translate(self._characters) for piece in self._pieces.findall(unit))
        return array("i", [token.id for name in spelled for token in self._model.tokenize(name)]).tobytes()

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        split = [_UNIT.findall(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        for unit in set().union(*split) - self._known.keys():
            self._known[unit] = self._encode(unit)
        for units in split:
            yield np.frombuffer(b"".join([self._known[unit] for unit in units]), dtype=np.int32)

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character where each token starts; a byte belongs to the character whose first byte came last."""
        sizes = self._sizes[ids]
        character = np.cumsum(np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0 != 0x80, dtype=np.int32) - 1
        return character[np.cumsum(sizes) - sizes]


@lru_cache(maxsize=1)
def _unit_encoder(ranks_data: bytes) -> UnitEncoder:
    """One per Python worker, kept from task to task."""
    return UnitEncoder(*merge_rules(parse_ranks(ranks_data)), SPLIT_PATTERN)


def _groups(column: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about BATCH_CHARS, so that the units of a run fit in memory."""
    sizes = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False)) // BATCH_CHARS
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(column)]
    for start, end in zip(edges, edges[1:]):
        yield column.slice(start, end - start)


def _encoder(ranks_data: bytes, offsets: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _unit_encoder(ranks_data)
        for batch in batches:
            done = 0
            for column in _groups(batch.column("text")):
                texts = column.to_pylist()
                ids = list(encoder(texts))
                starts = list(map(encoder.starts, texts, ids)) if offsets else []
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column or [np.zeros(0, np.int32)])))
                         for column in (ids, starts)[:1 + offsets]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), *lists],
                                                 ["doc_id", "ids", "starts"][:1 + len(lists)])
                done += len(texts)
    return encode


def encode(documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
           offsets: bool = False) -> DataFrame:
    """(doc_id, ids) of every text, and with ``offsets`` the character where each token starts.

    A null or empty text has no ids.  Text that looks like a special token is
    ordinary text.  Rows keep their number and ids, repeated or null.  A token
    that begins inside a character starts where that character does.
    """
    columns = "doc_id LONG, ids ARRAY<INT>" + ", starts ARRAY<INT>" * offsets
    return table.texts(documents, id_column, text_column).mapInArrow(_encoder(read_file(ranks_file), offsets), columns)


@lru_cache(maxsize=1)
def _spellings(ranks_data: bytes) -> list[bytes]:
    """The bytes of every id, read back from the characters of the vocabulary."""
    vocabulary, _ = merge_rules(parse_ranks(ranks_data))
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    return [bytes(byte_of[c] for c in name) for name in sorted(vocabulary, key=vocabulary.get)]


def _decoder(ranks_data: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _spellings(ranks_data)
        for batch in batches:
            data = [b"".join([spelled[k] for k in row.values.to_numpy().tolist()]) if row.is_valid else b""
                    for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             [*batch.schema.names, "bytes"])
    return decode


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``bytes``, the text that the column ``ids`` stands for, to every row.

    The bytes are UTF-8 whenever the ids are those of a whole text; a cut
    inside a character leaves its bytes as they are.  Null ids give no bytes.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoder(read_file(ranks_file)), f"{columns}, bytes BINARY")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, starts = ([row.values.to_numpy().astype("<u4").tobytes() for row in batch.column(name)]
                       for name in ("ids", "starts"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(row) // 4 for row in ids], pa.int64()),
             *(pa.array(map(_sha256, column), pa.string()) for column in (ids, batch.column("bytes").to_pylist(), starts))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "starts_sha256"])


def _one_after_another(*steps: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Steps over Arrow batches as one, so that a task needs one Python worker and rows stay in it."""
    return lambda batches: reduce(lambda rows, step: step(rows), steps, batches)


def round_trip(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, bytes): the ids of every text, and the text that they decode to."""
    ranks_data = read_file(ranks_file)
    return table.texts(documents).mapInArrow(
        _one_after_another(_encoder(ranks_data, False), _decoder(ranks_data)), "doc_id LONG, ids ARRAY<INT>, bytes BINARY")


def round_trip_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Number of tokens and the SHA-256 of ids, of decoded bytes, and of the character where each token starts.

    Ids and starts are hashed as little-endian 32-bit integers.
    """
    ranks_data = read_file(ranks_file)
    return table.texts(documents).mapInArrow(
        _one_after_another(_encoder(ranks_data, True), _decoder(ranks_data), _digest),
        "doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING, starts_sha256 STRING")


def token_round_trip_from(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again, as digests to compare with the texts."""
    ranks_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return round_trip_digests(table.read(spark, folder, "documents"), ranks_file)
