"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from dbpulse.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({i: i + 32 for i in range(65, 91)})))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for word, n in words.items():
        like = [w for w in words if near(word, w)]
        form = min(like, key=lambda w: (-words[w], w), default=None)
        form = form if form and words[form] >= 5 * n else None
        found[word] = (form, n, len(like), words[form] if form else None)
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        found[word] += (root,)
    return found


def test_variants_equal_a_plain_comparison(spark):
    rng = random.Random(6)
    # Few letters make many near words, with equal letters in a row; the counts differ enough for chains of forms.
    words = sorted({"".join(rng.choice("aabÀ") for _ in range(rng.randint(5, 9))) for _ in range(250)})
    texts = [" ".join([w] * rng.choice([1, 5, 6, 30, 160, 900])) for w in words] + [None, "", "12 - _", "Straßen STRAßEN " * 5, "aaaaaaa " * 9000]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}
    expected = plain_variants(texts)
    assert got == expected
    assert any(v[0] and expected[v[0]][0] for v in expected.values())
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
