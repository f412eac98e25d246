"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import random

import pytest

from coinledger.llm.periodic_runs import periodic_runs, runs_of_texts


def brute_force(words, least=12):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted((a, length, period) for (a, length), period in found.items())


def periodic(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < draw.randint(1, 150):
        part = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, 9))
        words += part * draw.choice([1, 1, 2, 3, 8])
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    texts = [periodic(seed) for seed in range(300)] + [[], ["a"], ["a"] * 500, ["a", "b"] * 200 + ["a"]]
    got = runs_of_texts([[w.encode() for w in t] for t in texts], least)
    for words, runs in zip(texts, got, strict=True):
        assert runs == brute_force(words, least), words


def test_documents_collapse_to_the_first_period(spark):
    long = " ".join(str(i) for i in range(40_000)) + " x y z" * 20_000
    rows = [(1, "buy now\t" * 8 + "thanks", "a"), (2, None, "a"), (3, "", None), (None, "one two", "a"), (1, "no runs here", "b"), (5, long, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {(r.doc_id, r.collapsed[:20]): [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert got == {
        (1, "buy now thanks"): [(0, 16, 2)],
        (2, ""): [],
        (3, ""): [],
        (None, "one two"): [],
        (1, "no runs here"): [],
        (5, long[:20]): [(40_000, 60_000, 3)],
    }
    assert periodic_runs(docs.where("doc_id = 9")).count() == 0
