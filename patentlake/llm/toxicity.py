"""Toxicity by sparse logistic regression over hashed word n-grams and skip-grams.

Features are single words, neighbouring pairs and pairs with one word between them, hashed
into a fixed number of buckets; a text has a feature or not, however often it occurs.  The
follow-the-regularised-leader rule gives each weight its own learning rate and leaves most
weights exactly 0, so a fitted model is a short list of buckets that is cheap to send to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.llm import textarrays
from patentlake.llm.batches import bound_text_batches
from patentlake.llm.labels import training_sample

_WORDS = textarrays.alphabet(textarrays.PUNCTUATION, fold_case=True)
BUCKET_BITS = 20


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, pair and skip-pair, and the index of the text it is in."""
    words, first = textarrays.word_hashes(texts, _WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    grams, owners = [words], [owner]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        pair = words[:-gap] * np.uint64(2 * gap + 1) + textarrays.mix(words[gap:])
        grams.append(pair[together])
        owners.append(owner[gap:][together])
    hashed = textarrays.mix(np.concatenate(grams)) >> np.uint64(64 - BUCKET_BITS)
    return hashed.astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class SparseLogit:
    """Weights that are not 0, by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        out = []
        for block in textarrays.blocks(texts):
            grams, owner = ngram_buckets(block)
            used = np.flatnonzero(table[grams])
            once = np.unique(owner[used] << BUCKET_BITS | grams[used])
            margin = np.bincount(
                once >> BUCKET_BITS, table[once & ((1 << BUCKET_BITS) - 1)], len(block)
            )
            out.append(1 / (1 + np.exp(-np.clip(margin + self.intercept, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_grams(
    texts: pa.Array,
    labels: np.ndarray,
    passes: int = 4,
    rate: float = 0.3,
    smoothing: float = 1.0,
    sparsity: float = 2.0,
    ridge: float = 0.1,
) -> SparseLogit:
    """Go through the texts ``passes`` times, one proximal step for each text."""
    z, n = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    z0 = n0 = intercept = 0.0
    rows = []
    for block in textarrays.blocks(texts):
        grams, owner = ngram_buckets(block)
        once = np.unique(owner << BUCKET_BITS | grams)
        cuts = np.searchsorted(once >> BUCKET_BITS, np.arange(1, len(block)))
        rows += np.split((once & ((1 << BUCKET_BITS) - 1)).astype(np.int32), cuts)

    def weights(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - sparsity, 0)
        return -shrunk / ((smoothing + np.sqrt(n)) / rate + ridge)

    for _ in range(passes):
        for at, label in zip(rows, labels, strict=True):
            w = weights(z[at], n[at])
            p = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -50, 50)))
            slope = p - float(label)
            sigma = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - sigma * w
            n[at] += slope**2
            z0 += slope - (np.sqrt(n0 + slope**2) - np.sqrt(n0)) / rate * intercept
            n0 += slope**2
            intercept = -z0 / ((smoothing + np.sqrt(n0)) / rate)
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return SparseLogit(kept, w[kept].astype(np.float32), float(intercept))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> SparseLogit:
    """Fit on at most ``sample_rows`` documents that ``labels.toxic`` marks."""
    bound_text_batches(documents.sparkSession)
    sample = training_sample(documents, labels, "toxic", sample_rows).toArrow()
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return fit_grams(texts, sample["label"].to_numpy())


def toxicity_score(text: str | Column, model: SparseLogit) -> Column:
    """Probability that a text is toxic; null and empty texts get that of the intercept."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)
