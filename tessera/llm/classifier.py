"""Quality classifier: nearest-neighbour voting among labelled documents in a latent-semantic space.

Each text becomes a bag of its words, hashed to a fixed number of terms, and of writing-style terms: pairs of neighbouring
character kinds, and how often a word repeats the word before it.  Words tell what a text says, style how it is written;
both have the same share in the bag, whatever their number.  A truncated singular value decomposition of the labelled bags gives the latent space.  Every document
is compared with every labelled vector by exact cosine, in blocks, and its nearest neighbours vote on the label with
their similarity as weight.  Only the labelled sample (bounded by ``per_label``) travels to the driver and back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linking import bound_batches
from tessera.llm.tokens import PUNCTUATION, WHITESPACE, mix, slices, text_bytes, words

#: Character kinds: small letter (any byte above ASCII counts as one), capital, digit, line end, other space, and each
#: punctuation mark on its own.
KINDS = 5 + len(PUNCTUATION)
STYLE_TERMS = KINDS * KINDS + 2
WORD_TERMS = 2048
TERMS = STYLE_TERMS + WORD_TERMS
#: Texts whose bags are held at once.
BLOCK = 128


class Model(NamedTuple):
    """Labelled vectors in the latent space, and the way there."""

    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, unit length
    labels: np.ndarray
    neighbours: int


def _kinds() -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[65:91], table[48:58], table[:33], table[10] = 1, 2, 4, 3
    table[list(PUNCTUATION)] = 5 + np.arange(len(PUNCTUATION))
    return table


def style_terms(texts: pa.Array) -> np.ndarray:
    """Term counts, one row for each text (all zero for null and for texts of less than two bytes)."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    counts = np.zeros((n, STYLE_TERMS), dtype=np.float32)
    if len(data) > 1:
        kinds = _kinds()[data]
        owner = np.repeat(np.arange(n, dtype=np.int64) * STYLE_TERMS, np.diff(offsets))
        inner = owner[1:] == owner[:-1]
        pairs = (owner[1:] + kinds[:-1] * KINDS + kinds[1:])[inner]
        counts += np.bincount(pairs, minlength=n * STYLE_TERMS).reshape(n, STYLE_TERMS)
    found = words(texts)
    owner = np.repeat(np.arange(n), np.diff(found.first))
    again = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    counts[:, -2] = 4 * np.bincount(owner[1:][again], minlength=n)
    counts[:, -1] = np.diff(found.first)
    return counts


def word_terms(texts: pa.Array) -> np.ndarray:
    """Counts of hashed words without case and punctuation, one row for each text.

    Characters of three or more bytes also count one by one, as many of their scripts put no spaces between words.
    """
    found = words(texts, WHITESPACE + PUNCTUATION, lower=True)
    data, offsets = text_bytes(texts)
    at = np.flatnonzero(data >= 0xE0)
    characters = mix((data[at].astype(np.uint64) << np.uint64(16)) | (data[at + 1].astype(np.uint64) << np.uint64(8)) | data[at + 2])
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(found.first)), np.searchsorted(offsets, at, side="right") - 1])
    term = (np.concatenate([found.hashes, characters]) % np.uint64(WORD_TERMS)).astype(np.int64)
    return np.bincount(owner * WORD_TERMS + term, minlength=len(texts) * WORD_TERMS).reshape(-1, WORD_TERMS).astype(np.float32)


def _bags(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(low, high, term counts) for row ranges that cover the texts."""
    for start, end in slices(texts):
        for low in range(start, end, BLOCK):
            part = texts.slice(low, min(BLOCK, end - low))
            yield low, low + len(part), np.hstack([style_terms(part), word_terms(part)])


def _damped(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of relative frequencies among the style terms and among the words, times the term weights."""
    parts = np.split(counts, [STYLE_TERMS], axis=1)
    return np.sqrt(np.hstack([part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in parts])) * weights


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _main_axes(bags: np.ndarray, dimensions: int, rounds: int = 30) -> np.ndarray:
    """The ``dimensions`` largest right singular vectors, by repeated multiplication with a narrow matrix."""
    axes = np.random.default_rng(0).normal(size=(bags.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(bags.T @ (bags @ axes))[0]
    turn = np.linalg.svd(bags @ axes, full_matrices=False)[2]
    return (axes @ turn.T)[:, :dimensions]


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 1500, dimensions: int = 48, neighbours: int = 15) -> Model:
    """Fit on at most ``per_label`` documents of each label (0 and 1), taken by the hash of their id.  Of rows that
    share an id, the text that sorts first counts.

    ``labels`` holds ``doc_id`` and the label column.  Null labels and ids take no part.  Without any labelled
    document the model gives every text the score 0.5.
    """
    bound_batches(documents.sparkSession)
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where("doc_id is not null and _label in (0, 1)")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("_label")]
    sample = known.where("_label = 0").orderBy(*order).limit(per_label).union(known.where("_label = 1").orderBy(*order).limit(per_label))

    def count(batches):
        for batch in batches:
            for low, high, rows in _bags(batch.column("text")):
                packed = [pa.compress(r.tobytes(), codec="zstd", asbytes=True) for r in rows]  # most counts are zero
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("_label").slice(low, high - low), pa.array(packed, pa.binary())],
                    ["doc_id", "label", "terms"],
                )

    chosen = documents.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id").groupBy("doc_id", "_label").agg(F.min("text").alias("text"))
    rows = sorted(chosen.mapInArrow(count, "doc_id long, label int, terms binary").collect())
    if not rows:
        return Model(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32), 1)
    bags = np.empty((len(rows), TERMS), np.float32)
    for bag, row in zip(bags, rows):
        bag[:] = np.frombuffer(pa.decompress(row.terms, decompressed_size=bag.nbytes, codec="zstd", asbytes=True), np.float32)
    weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(bags, axis=0))).astype(np.float32) + 1
    for low in range(0, len(bags), BLOCK):
        bags[low : low + BLOCK] = _damped(bags[low : low + BLOCK], weights)
    axes = _main_axes(bags, dimensions)
    return Model(weights, axes, _unit(bags @ axes), np.array([r.label for r in rows], np.float32), min(neighbours, len(rows)))


def vote(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of each text: the neighbours' labels weighted by similarity; texts without terms get the mean label."""
    scores = np.full(len(texts), float(model.labels.mean()))
    for low, high, counts in _bags(texts):
        near = _unit(_damped(counts, model.weights) @ model.axes) @ model.vectors.T
        best = np.argpartition(-near, model.neighbours - 1, axis=1)[:, : model.neighbours]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        some = total > 0
        scores[np.arange(low, high)[some]] = ((weight * model.labels[best]).sum(axis=1)[some] / total[some]).clip(0, 1)
    return scores


def quality_score(model: Model, text):
    """Column with the score (0 to 1) of a text column; null counts as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(vote(model, texts))

    return score(text)
