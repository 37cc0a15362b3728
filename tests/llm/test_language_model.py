"""Text scores against plain Python counts, and the learned weights against known ones."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from transitwx.llm import language_model
from transitwx.llm.language_model import even_weights, score_texts

TEXTS = {
    1: ("The cat sat on the mat", False),
    2: ("the CAT sat\x0bon  a\tmat \n", False),
    3: ("the dog sat on the cat", True),
    4: (None, False),
    5: ("", True),
    6: (" \t\r\n", None),
    7: ("É é the cat", False),
    8: ("é zebra zebra the cat", True),
    9: ("a a a a a a a", False),
}


def tokens(text):
    return ["<", "<", *(text or "").encode().lower().split(), ">"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, held) for i, (text, held) in TEXTS.items()] + [(1, *TEXTS[1])]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")


def test_scores_are_the_mixture_of_relative_frequencies(documents):
    """All texts are in one block here, so nothing is held out: known contexts mix evenly."""
    lists = [tokens(text) for text, held in [*TEXTS.values(), TEXTS[1]] if not held]
    words = Counter(t for x in lists for t in x[2:])
    contexts, pairs = Counter(), Counter()
    triples = Counter(tuple(x[i - 2 : i + 1]) for x in lists for i in range(2, len(x)))
    for (a, b, c), n in triples.items():
        contexts[a, b] += n
        contexts[b] += n
        pairs[b, c] += n
    total, known = sum(words.values()), len(words)
    rows = score_texts(documents.withColumn("score", documents.doc_id).coalesce(1)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        x = tokens(TEXTS[r.doc_id][0])
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(x) - 2, total, sum(t in words for t in x[2:]))
        assert r.held_out == bool(TEXTS[r.doc_id][1])
        assert r.base_score == pytest.approx(sum(math.log10((words[t] + 1) / (total + known + 1)) for t in x[2:]))
        if r.n_known < r.n_tokens:
            continue
        score = 0
        for a, b, c in zip(x, x[1:], x[2:]):
            parts = [words[c] / total, 1 / (known + 1), pairs[b, c] / contexts[b]]
            parts += [triples[a, b, c] / contexts[a, b]] if contexts[a, b] else []
            score += math.log10(sum(parts) / len(parts))
        assert r.score == pytest.approx(score)


def test_learned_scores_beat_word_counts_on_held_out_texts(spark, prose, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 500)
    monkeypatch.setattr(language_model, "RANGE_GRAMS", 3000)
    phrases = [prose(i, 6) for i in range(40)]
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(phrases[k] for k in draw.integers(0, 40, 12)), i % 7 == 2) for i in range(150)]
    one = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = score_texts(one.repartition(4)).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in held)
    again = {r.doc_id: r for r in score_texts(one.repartition(2)).collect()}
    assert all(again[r.doc_id].base_score == pytest.approx(r.base_score) for r in got)


def test_expectation_maximisation_finds_the_weights():
    """Made-up events from a mixture whose components never overlap."""
    even = even_weights(64 + 1)
    share = np.eye(3) * 0.5
    n = np.array([600, 300, 100])
    cells = pa.table({"bucket": [65] * 3, "n": n, "triple": share[0] * n, "pair": share[1] * n, "word": share[2] * n})
    weights = language_model._learned(10**9)(cells)["weights"][0].as_py()
    assert weights == pytest.approx((np.append(n, 0) + even) / 1001, abs=1e-4)
    assert list(even_weights(0)) == [0, 0, 0.5, 0.5]


def test_no_documents_and_no_training(documents):
    assert score_texts(documents.limit(0)).count() == 0
    rows = score_texts(documents.where("held_out")).collect()
    assert len(rows) == 3 and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
