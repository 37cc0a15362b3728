"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np

from transitwx.llm.periodic_runs import find_runs, periodic_runs, run_digests, squared_differences


def plain_runs(words):
    """(start, length, period) of all runs, by start, then period."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = (d for d in range(1, q) if q % d == 0)
            if length >= max(6, 4 * q) and not any(words[i : j + q - d] == words[i + d : j + q] for d in shorter):
                out.append((i, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def periodic_words(draw):
    """Made-up words of few kinds, often periodic from some place on."""
    kinds, n = draw.choice([1, 2, 3, 6]), draw.randint(0, 120)
    words = [draw.randrange(kinds) for _ in range(n)]
    if n and draw.random() < 0.6:
        a = draw.randrange(n)
        p = 1 + (n - a) // draw.randint(3, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_squared_differences_are_exact():
    draw = np.random.default_rng(5)
    for length in (1, 2, 8, 64):
        most = int(((15 * 2**27) // length) ** 0.5)
        blocks, windows = draw.integers(0, most, (7, length)).astype(np.uint64), draw.integers(0, most, (7, 2 * length)).astype(np.uint64)
        got = squared_differences(blocks, windows)
        for d in range(length):
            want = ((blocks.astype(int) - windows[:, d : d + length].astype(int)) ** 2).sum(axis=1)
            assert (got[:, d] == want).all()


def test_runs_of_texts_laid_end_to_end():
    draw = random.Random(8)
    for _ in range(400):
        texts = [periodic_words(draw) for _ in range(draw.randint(1, 4))]
        laid, want = [], []
        for i, words in enumerate(texts):
            want += [(start + len(laid), length, q) for start, length, q in plain_runs(words)]
            laid += [*words, 100 + i]
        got = find_runs(np.array(laid, np.int64), max(map(len, texts)))
        assert [tuple(r) for r in got.tolist()] == want


def test_documents_with_odd_rows(corpus):
    draw = random.Random(2)
    texts = [None, "", " \t\n", "one", "É é É é\x0bÉ é É é", "a b " * 7, "x " * 5, "x " * 6, "Ab ab " * 9, "w " * 5000 + "v"]
    texts += [" ".join(map(str, periodic_words(draw))) for _ in range(60)]
    docs = corpus(*enumerate(texts), (3, "one")).repartition(3)
    rows = run_digests(docs).collect()
    assert len(rows) == len(texts) + 1
    found = {r.doc_id: r for r in rows}
    kept = {r.doc_id: r.collapsed for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        r = found[i]
        assert r.n_runs == len(runs) and kept[i] == collapsed.decode()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert (r.start, r.length, r.period, r.exponent_milli) == longest


def test_no_documents(corpus):
    assert run_digests(corpus((1, "a")).limit(0)).count() == 0
