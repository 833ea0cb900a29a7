"""Quality scores by attention-based multiple-instance learning (Ilse et al., ICML 2018).

A document is a bag of passages and only the bag has a label.  Every passage
is encoded on its own; gated attention, learned from document labels alone,
says how much each passage counts; the weighted mean of the encodings is
scored.  A page of boilerplate inside a long good text can thus decide.

The encoding counts how kinds of characters follow one another, which tells
prose from tables, shouting and noise in any language, and how varied the
words are.  The model is small, is fitted with numpy on a bounded sample, and
is then applied to every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import scan, table
from stratum.llm.labelled import fold_of, sample

FOLDS, HELD_OUT = 5, 0
SAMPLE_ROWS = 1_500
PASSAGE_BYTES = 1_024
THRESHOLD = 0.3
HIDDEN, EPOCHS, LEARNING_RATE, DECAY = 12, 250, 0.02, 1e-3

# Kinds of bytes: lower case, upper case, digit, space, newline, sentence marks, other marks one by one in groups.
KINDS = np.full(256, 9, dtype=np.int64)
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                  b"\n\r", b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@\\^_`{}~[]")):
    KINDS[list(_members)] = _kind
_N_KINDS = 10
FEATURES = _N_KINDS * _N_KINDS + 3


def encode_passages(texts: scan.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a slice, and the first passage of each row (with the total at the end).

    Every row has at least one passage, which for an empty text is all zeros.
    """
    sizes = np.diff(texts.bounds)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(counts)))
    n = int(first[-1])
    row = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[row] + (np.arange(len(texts.data)) - texts.bounds[row]) // PASSAGE_BYTES
    kind = KINDS[texts.data]
    joined = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * _N_KINDS + kind[:-1]) * _N_KINDS + kind[1:]
    follows = np.bincount(pairs[joined], minlength=n * _N_KINDS * _N_KINDS).reshape(n, -1)
    length = np.bincount(passage, minlength=n)
    found = scan.words(texts)
    home = passage[found.starts] if len(found.starts) else np.zeros(0, dtype=np.int64)
    words = np.bincount(home, minlength=n)
    order = np.lexsort((found.hashes, home))
    h, p = found.hashes[order], home[order]
    fresh = np.ones(len(h), dtype=bool)
    fresh[1:] = (h[1:] != h[:-1]) | (p[1:] != p[:-1])
    distinct = np.bincount(p[fresh], minlength=n)
    rates = np.sqrt(follows / np.maximum(length, 1)[:, None])
    rest = np.column_stack([distinct / np.maximum(words, 1), words * 8 / np.maximum(length, 1),
                            np.log1p(length) / 7])
    return np.hstack([rates, rest]).astype(np.float32), first


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score; ``mean`` and ``scale`` standardise the features."""
    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        x = np.hstack([(features - self.mean) / self.scale, np.ones((len(features), 1), dtype=np.float32)])
        h = np.tanh(x @ self.encode)
        t, g = np.tanh(h @ self.tanh), 1 / (1 + np.exp(-(h @ self.gate)))
        e = np.exp(np.clip((t * g) @ self.attend, -20, 20))
        counts = np.diff(first)
        a = e / np.repeat(np.add.reduceat(e, first[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-(z @ self.out[:-1] + self.out[-1])))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}

    def gradients(self, state: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by weight."""
        h, t, g, a = (state[k] for k in "htga")
        counts = np.diff(first)
        d_score = (state["score"] - labels) / len(labels)
        d_z = np.repeat(d_score[:, None] * self.out[:-1], counts, axis=0)
        d_a = (d_z * h).sum(axis=1)
        d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, first[:-1]), counts))
        d_tg = d_e[:, None] * self.attend
        d_t, d_g = d_tg * g * (1 - t * t), d_tg * t * g * (1 - g)
        d_h = a[:, None] * d_z + d_t @ self.tanh.T + d_g @ self.gate.T
        return {"encode": state["x"].T @ (d_h * (1 - h * h)), "tanh": h.T @ d_t, "gate": h.T @ d_g,
                "attend": (t * g).T @ d_e, "out": np.append(state["z"].T @ d_score, d_score.sum())}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS) -> AttentionModel:
    """Fit by Adam on all bags at once; the same data always give the same model."""
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-2, draw(features.shape[1] + 1, HIDDEN),
                           draw(HIDDEN, HIDDEN), draw(HIDDEN, HIDDEN), draw(HIDDEN), draw(HIDDEN + 1))
    names = [f.name for f in fields(model)][2:]
    moments = {name: [np.zeros_like(getattr(model, name)) for _ in range(2)] for name in names}
    for step in range(1, epochs + 1):
        found = model.gradients(model.forward(features, first), first, labels)
        for name in names:
            weight, (m, v) = getattr(model, name), moments[name]
            d = found[name] + DECAY * weight
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            weight -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in scan.slices(batch.column("text")):
            features, first = encode_passages(part)
            rows = batch.slice(part.first, len(first) - 1)
            bags = pa.array([features[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), bags],
                                             ["doc_id", "label", "passages"])


def train(labelled: DataFrame) -> AttentionModel | None:
    """A model from (doc_id, text, label) rows, or None without rows of both labels."""
    bags = labelled.select("doc_id", "text", "label").mapInArrow(
        _encode_bags, "doc_id LONG, label INT, passages BINARY").toArrow().sort_by("doc_id")
    labels = bags["label"].to_numpy().astype(np.float64)
    if len(set(labels)) < 2:
        return None
    passages = [np.frombuffer(bag.as_buffer(), dtype=np.float32).reshape(-1, FEATURES) for bag in bags["passages"]]
    first = np.concatenate(([0], np.cumsum([len(p) for p in passages])))
    return fit(np.vstack(passages), first, labels)


def _scorer(model: AttentionModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in scan.slices(batch.column(1)):
                n = len(part.bounds) - 1
                scores = model.forward(*encode_passages(part))["score"] if model else np.full(n, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, n), pa.array(scores)],
                                                 ["doc_id", "score"])
    return run


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) of every document, from 0 to 1; higher means that label 1 is likelier.

    The model is fitted on at most ``sample_rows`` labelled documents of each
    label (``labels``: doc_id, quality) outside the held-out fold; without
    both labels every score is 0.5.  Null and empty texts are scored as one
    empty passage.  Repeated rows stay repeated.
    """
    known = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = train(sample(known, labels, "quality", FOLDS, HELD_OUT, (sample_rows, sample_rows)))
    return table.texts(documents, id_column, text_column).mapInArrow(_scorer(model), "doc_id LONG, score DOUBLE")


def document_quality_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, with the held-out fold marked."""
    scores = score_quality(table.read(spark, folder, "documents"), table.read(spark, folder, "labels"))
    return scores.select("doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
