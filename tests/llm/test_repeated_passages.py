"""Removal of repeated passages against brute force over all windows."""

from __future__ import annotations

import random
import re

import pytest

from coinledger.llm.repeated_passages import without_repeats
from coinledger.llm.suffix_automaton import SuffixAutomaton


def test_matching_statistics_equal_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        passages = [[draw.choice("abc").encode() for _ in range(draw.randint(0, 15))] for _ in range(draw.randint(0, 4))]
        words = [draw.choice("abcd").encode() for _ in range(30)]
        known = {tuple(p[i:j]) for p in passages for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
        want = [max((n for n in range(1, at + 1) if tuple(words[at - n : at]) in known), default=0) for at in range(1, 31)]
        assert SuffixAutomaton(passages).matching_statistics(words) == want


def brute_force(rows, window):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            stretch = tuple(words[i : i + window])
            if stretch in seen:
                gone |= set(range(i, i + window))
            seen.add(stretch)
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


def made_up_rows():
    draw = random.Random(7)
    passages = [[draw.choice(["a", "b", "é", "Long", "日本"]) + str(draw.randint(0, 40)) for _ in range(draw.randint(4, 30))] for _ in range(12)]
    rows = []
    for doc_id in draw.sample(range(1000), 150):
        words = [w for _ in range(draw.randint(0, 6)) for w in [*draw.choice(passages), *(str(draw.random()) for _ in range(draw.choice([0, 0, 3])))]]
        rows.append((doc_id, "".join(w + draw.choice([" ", "\n", "\t  "]) for w in words)))
    same = "the very same text of more than just a few words " * 3
    return [*rows, *[(i, same) for i in range(2000, 2060)], (None, None), (3000, ""), (3001, "x " * 300), (3002, "no id twice"), (-5, rows[3][1])]


@pytest.mark.parametrize("window, block_bytes", [(20, 1 << 20), (5, 500)])
def test_repeats_equal_brute_force(spark, window, block_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, block int").repartition(3)
    got = sorted((tuple(r) for r in without_repeats(docs, window, block_bytes=block_bytes).collect()), key=str)
    assert got == brute_force(rows, window)
    assert without_repeats(docs.where("doc_id = 9999")).count() == 0


@pytest.mark.parametrize("parts", [1, 2])
def test_nothing_is_shared_between_blocks(spark, parts):
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(30)) + " again and again" * (i == 1) * 12) for i in range(parts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(parts, "doc_id")
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=str) == brute_force(rows, 20)
