"""Collocations and their filters against counts by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinledger.llm import quotient_filter
from coinledger.llm.collocations import collocations


@pytest.mark.parametrize("n, bits", [(0, 8), (1, 8), (200, 8), (300, 16), (5000, 40), (70_000, 24), (70_000, 64)])
def test_filter_gives_keys_and_counts_back(n, bits):
    draw = np.random.default_rng(n)
    keys = np.unique(draw.integers(0, 1 << bits, n, dtype=np.uint64))
    places = quotient_filter.permute(keys, bits)
    assert len(np.unique(places)) == len(keys) and (quotient_filter.restore(places, bits) == keys).all()
    places, counts = np.sort(places), draw.choice([1, 2, 254, 255, 10**12], len(keys))
    again = quotient_filter.unpack(quotient_filter.pack(places, counts, bits))
    assert (again[0] == places).all() and (again[1] == counts).all()


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= count[q[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase in inside:
                continue
            cuts = [(1000 * a * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows():
    draw = random.Random(5)
    words = ["New", "new", "York", "ÉTÉ", "été", "of", "the", "a", "<x>", "日本"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice(["  ", " ", " ", "\t", ", ", "\n", "!"]) for _ in range(draw.randint(0, 60)))) for _ in range(400)]
    return [*rows, ("en", None), ("en", ""), (None, " . "), ("en", "the same line here " * 3000), *[("de", "eins zwei drei vier fünf sechs")] * 9]


@pytest.mark.parametrize("least, top, block_bytes", [(5, 40, 1 << 20), (9, 10_000, 300)])
def test_collocations_equal_brute_force(spark, least, top, block_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, count int").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least, top=top, block_bytes=block_bytes).collect())
    assert got == brute_force(rows, least, top)


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.where("lang = 'fr'")).count() == 0
