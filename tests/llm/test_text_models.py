"""Classifiers learn from small corpora made up for the tests and are judged on other rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from patentlake.llm import byte_tokens, line_quality, piecewise, textarrays, toxicity

ODD = pa.array([None, "", " \n\t\n", "word", "long " * 300_000, "same\nsame\nsame"])


def _prose(rng, words=60):
    return " ".join(rng.choice(["the", "river", "runs", "over", "old", "stones", "and", "sand"]) for _ in range(words))


def test_equal_words_have_equal_hashes_in_any_text():
    values = textarrays.alphabet(textarrays.WHITESPACE, fold_case=True)
    texts = pa.array(["One two", None, "two  ONE\nthree", ""])
    hashes, first = textarrays.word_hashes(texts, values)
    assert first.tolist() == [0, 2, 2, 5, 5]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_junk_lines_lower_the_quality():
    rng = random.Random(1)
    good = ["\n".join(_prose(rng, 20) + "." for _ in range(5)) for _ in range(60)]
    bad = ["\n".join(_prose(rng, 20).upper().replace(" ", "!! ") for _ in range(5)) for _ in range(60)]
    field = line_quality.fit_lines(pa.array(good[:40] + bad[:40]), np.array([1] * 40 + [0] * 40))
    assert field.quality(pa.array(good[40:])).min() > 0.7
    assert field.quality(pa.array(bad[40:])).max() < 0.3
    odd = field.quality(ODD)
    assert odd[:3].tolist() == [0, 0, 0] and ((odd >= 0) & (odd <= 1)).all()


def test_marginals_equal_a_sum_over_all_labellings():
    emission, follow = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.9, -0.4], [0.1, 0.6]])
    total, good = 0.0, np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        score = sum(emission[k] * y for k, y in enumerate(labels))
        weight = np.exp(score + follow[labels[0], labels[1]] + follow[labels[1], labels[2]])
        total += weight
        good += weight * np.array(labels)
    found, _ = line_quality.marginals(emission, np.array([0, 3, 3, 4]), follow)
    assert found[:3, 1] == pytest.approx(good / total)
    assert found[3, 1] == pytest.approx(1 / (1 + np.exp(-0.5)))


def test_toxic_words_are_found_in_unseen_texts():
    rng = random.Random(2)
    texts, labels = [], []
    for k in range(600):
        words = _prose(rng).split()
        if k % 3 == 0:
            words[rng.randrange(len(words))] = "nastyword"  # stands for an insult
        texts.append(" ".join(words))
        labels.append(int(k % 3 == 0))
    model = toxicity.fit_grams(pa.array(texts[:450]), np.array(labels[:450]))
    scores = model.probability(pa.array(texts[450:]))
    assert ((scores >= 0.5) == np.array(labels[450:])).mean() > 0.98
    assert len(model.buckets) < 200
    assert len(model.probability(ODD)) == len(ODD)


def test_models_without_any_labelled_text_still_score():
    nothing = pa.array([], pa.string())
    assert line_quality.fit_lines(nothing, np.array([])).quality(pa.array(["a b"])).tolist() == [0.5]
    assert toxicity.fit_grams(nothing, np.array([])).probability(pa.array(["a b"])).tolist() == [0.5]


def test_pieces_are_cut_before_words_only():
    texts = pa.array(["a  b c ", "", None, " \n d", "é  　x y"])
    pieces, first = piecewise.cut_before_spaces(texts, b" ", no_start=byte_tokens._MAY_BE_SPACE)
    found = [pieces.to_pylist()[a:b] for a, b in zip(first, first[1:], strict=False)]
    assert found == [["a ", " b", " c "], [], [], [" \n", " d"], ["é  　x", " y"]]


def test_forgetting_pieces_changes_no_ids():
    def encode(pieces):
        return piecewise.joined([list(piece.encode()) for piece in pieces])

    tokens = piecewise.PieceTokens(encode, max_pieces=2)
    for texts in (["one two", "", "two three one"], ["four one"], ["one two", "five"]):
        ids, counts = tokens(*piecewise.cut_before_spaces(pa.array(texts), b" "))
        assert bytes(ids.tolist()).decode() == "".join(texts) and counts.tolist() == [len(t) for t in texts]
