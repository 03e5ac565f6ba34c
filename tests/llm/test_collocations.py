"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from burnbook.llm import collocations as module
from burnbook.llm.collocations import collocations, frequent_phrases
from tests.llm.texts import odd_texts


def expected(rows, keep, least):
    """Counts all phrases of every text in plain Python."""
    counts, words = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            part = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(part)
            for length in (1, 2, 3):
                found.update(tuple(part[i:i + length]) for i in range(len(part) - length + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in good.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        best = []
        for p, a in good.items():
            if p not in covered:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:keep])]
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "the", "Ä", "\x00"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = []
    for i in range(n):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 80))
        text = "".join(w + rng.choice((" ", " ", " ", "  ", "\t", ", ", ".", "\n")) for w in words)
        texts.append((rng.choice(("en", "en", "de", None)), text + rng.choice(("", " new york city", " of the of the of the"))))
    return texts


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up(1, 400) + [("en", t) for t in odd_texts().values()] + [("en", "same words here " * 3000)]
    docs = spark.createDataFrame([(i, lang, text, 7) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, n int")
    assert sorted(map(tuple, collocations(docs, keep=150).collect())) == expected(rows, 150, 10)
    # Small blocks, parts and buckets: every border is crossed, and common words are spread.
    for name, value in {"BLOCK_WORDS": 900, "PART_WORDS": 350, "BUCKET_WORDS": 3000, "COMMON_SHARE": 20}.items():
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, collocations(docs, keep=10_000).collect())) == expected(rows, 10_000, 10)
    assert collocations(docs.limit(0)).count() == 0


def test_quicksort_finds_every_frequent_beginning():
    rng = np.random.default_rng(1)
    words, counts = rng.zipf(1.5, (3, 5000)) % 50, rng.integers(1, 4, 5000)
    plain = Counter()
    for suffix, n in zip(words.T.tolist(), counts.tolist()):
        for length in (1, 2, 3):
            plain[tuple(suffix[:length])] += n
    found = {tuple(words[:d, p].tolist()): c for part in frequent_phrases(words, counts, 10) for d, p, c in zip(*(x.tolist() for x in part))}
    assert found == {p: n for p, n in plain.items() if n >= 10}
