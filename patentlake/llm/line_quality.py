"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's features describe its characters, its words and
whether it repeats an earlier line, together with the same features of the lines before and
after it.  The two labels follow each other with learned affinities, so a doubtful line is
judged with its surroundings.  Forward-backward gives each line's probability of being good, and
a document's quality is the mean of these, weighted by line length.

Lines inherit the label of their document for fitting.  Fitting runs on a bounded sample of
labelled documents; scoring reads every whole text, a few megabytes at a time.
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

_LINES = textarrays.alphabet(b"\n")
_WORDS = textarrays.alphabet(textarrays.WHITESPACE)
_KINDS = (
    bytes(range(65, 91)),
    bytes(range(48, 58)),
    b" \t\r\x0b\x0c",
    b".,;:'\"?()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_IN_KIND = np.array([[b in kind for b in range(256)] for kind in _KINDS], np.uint8)
OWN_FEATURES = len(_KINDS) + 5


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all non-empty lines, their lengths without white space, and each text's first line (and the end).

    Columns: the share of each kind of character, log length, mean word length, the share of
    words equal to the word before, whether the line is short, and whether an earlier line of
    the text equals it.
    """
    data, offsets = textarrays.text_bytes(texts)
    counts, lengths = [np.empty((0, len(_KINDS)))], [np.empty(0, np.int64)]
    starts_all = [np.empty(0, np.int64)]
    for begin, part, starts in textarrays.segments(data, offsets, _LINES):
        if len(starts):
            kinds = [np.add.reduceat(k[part], starts, dtype=np.int64) for k in _IN_KIND]
            counts.append(np.stack(kinds, axis=1))
            filled = (part != 10).astype(np.uint8)
            lengths.append(np.add.reduceat(filled, starts, dtype=np.int64))
            starts_all.append(starts + begin)
    count, length = np.concatenate(counts), np.concatenate(lengths)
    begins = np.concatenate(starts_all)
    first = np.searchsorted(begins, offsets)
    words, places = textarrays.placed_words(texts, _WORDS)
    echo = np.zeros(len(words) + 1, np.int64)
    echo[2:] = np.cumsum(words[1:] == words[:-1])
    cuts = np.append(np.searchsorted(places, begins), len(words))
    n_words = np.diff(cuts)
    hashes, _ = textarrays.word_hashes(texts, _LINES)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keyed = textarrays.mix(hashes + owner * np.uint64(0x9E3779B97F4A7C15))
    seen = np.ones(len(keyed), bool)
    seen[np.unique(keyed, return_index=True)[1]] = False
    shares = count / np.maximum(length, 1)[:, None]
    own = np.column_stack([
        shares,
        np.log1p(length) / 5,
        np.minimum((length - count[:, 2]) / np.maximum(n_words, 1), 20) / 10,
        np.diff(echo[cuts]) / np.maximum(n_words, 1),
        length < 30,
        seen,
    ])
    return own, length - count[:, 2], first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    begins, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[begins] = 0
    after[ends] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def marginals(
    emission: np.ndarray, first: np.ndarray, follow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``emission`` has each line's log odds of being good by its features, ``follow`` the 2 x 2
    affinities (bad, good) between neighbouring lines.  Returns each line's probabilities of
    (bad, good) and the expected number of each pair of neighbouring labels.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins = first[:-1][order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    good = 1 / (1 + np.exp(-np.clip(emission, -50, 50)))
    local = np.stack([1 - good, good], axis=1) + 1e-30
    step = np.exp(follow - follow.max())
    forward, backward = local.copy(), np.ones_like(local)
    pairs = np.zeros((2, 2))
    for t, n in enumerate(active):
        at = begins[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begins[:active[t]] + t
        onward = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * onward[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = onward @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


@dataclass(frozen=True)
class LineField:
    """Fitted weights of the field: one per feature, and the affinities of neighbouring labels."""

    weights: np.ndarray
    follow: np.ndarray

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean probability of good lines; 0 for texts without a line."""
        out = []
        for block in textarrays.blocks(texts):
            own, length, first = line_features(block)
            score = np.zeros(len(block))
            if len(own):
                p, _ = marginals(with_neighbours(own, first) @ self.weights, first, self.follow)
                owner = np.repeat(np.arange(len(block)), np.diff(first))
                good = np.bincount(owner, p[:, 1] * length, len(block))
                score = good / np.maximum(np.bincount(owner, length, len(block)), 1)
            out.append(np.clip(score, 0, 1))
        return np.concatenate(out) if out else np.zeros(0)


def fit_lines(texts: pa.Array, labels: np.ndarray, rounds: int = 300, ridge: float = 1e-5) -> LineField:
    """Maximise the penalised likelihood of the line labels by adaptive gradient steps.

    With no lines to learn from, every line is as likely good as bad.
    """
    own, _, first = line_features(texts)
    x = with_neighbours(own, first) if len(own) else np.zeros((0, 3 * OWN_FEATURES + 1))
    y = np.repeat(labels.astype(float), np.diff(first))
    same_text = np.repeat(np.arange(len(texts)), np.diff(first))
    inner = same_text[1:] == same_text[:-1] if len(y) else np.zeros(0, bool)
    told = np.array([
        [np.sum(inner & (y[:-1] == a) & (y[1:] == b)) for b in (0, 1)] for a in (0, 1)
    ], float) if len(y) else np.zeros((2, 2))
    size = x.shape[1]
    theta = np.zeros(size + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1 if len(y) else 1):
        p, pairs = marginals(x @ theta[:size], first, theta[size:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - p[:, 1]), (told - pairs).ravel()]) / len(y)
        slope -= ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:size], theta[size:].reshape(2, 2))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> LineField:
    """Fit the field on at most ``sample_rows`` documents that ``labels.quality`` marks."""
    bound_text_batches(documents.sparkSession)
    sample = training_sample(documents, labels, "quality", sample_rows).toArrow()
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return fit_lines(texts, sample["label"].to_numpy())


def quality_score(text: str | Column, field: LineField) -> Column:
    """Quality between 0 and 1 of a text column; null, empty and blank texts get 0."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(field.quality(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)
