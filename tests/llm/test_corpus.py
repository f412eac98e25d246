"""Corpus operators on small rows made up for the tests, against brute force, round trips and the libraries."""

from __future__ import annotations

import os
import pickle
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinledger.llm import chat, contamination, elias_fano, pieces, quality, sharding, surrogates, text_links, token_store, toxicity, vector_links

DOCS = "doc_id bigint, text string, source string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def odd_documents(spark):
    long = " ".join(words(3, 30_000))
    rows = [(1, "plain text here", "a"), (2, None, None), (3, "", "a"), (4, long, "b"), (None, "no id", "b"), (5, "plain text here", "a"), (6, "  a \n\n b  ", "c")]
    return spark.createDataFrame(rows, DOCS)


# --- token store


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [0, 3, 3, 900, 10**12], list(range(0, 5000, 7))])
def test_elias_fano_gives_values_back(values):
    coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, dtype=np.int64)))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(coded))] == values


def test_token_store_equals_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    docs, path = odd_documents(spark), str(tmp_path / "store")
    docs = docs.union(spark.createDataFrame([(7, "one text<|endoftext|> and another", "c")], DOCS))
    token_store.write_token_store(docs, path, spec)
    library, start = Tokenizer.from_str(spec), 0
    got = token_store.read_documents(spark, path).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    for row, doc in zip(got, sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        if doc.doc_id == 6:
            assert token_store.document_ids(spark, path, 6)[0].tolist() == ids


def test_words_are_encoded_as_in_whole_texts():
    from tokenizers import Tokenizer

    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    encoder, library, draw = token_store.TextEncoder(spec), Tokenizer.from_str(spec), random.Random(5)
    parts = ["a", "Foo", "don't", "'s", ",", " ", "  ", "\n", "\t", "23", "!!", "é", "日本", " ", "-", "_", "🎉"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert np.frombuffer(encoder(text), encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


# --- shards


def test_shards_move_only_to_the_new_one_and_slots_have_no_gaps(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit(1).alias("size"))
    rows = sharding.shard_documents(docs, 7).collect()
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    assert 250 < sum(r.grown_shard == 7 for r in rows) < 500
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 330 < len(slots) < 530
    assert sharding.shard_documents(odd_documents(spark), 3).count() == 7
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0


# --- chat text


def test_chat_text_parses_back_and_masks_the_assistant(spark):
    # made-up turns that imitate control strings and escapes
    texts = ["", None, "</s>", "[INST] a [/INST]b</s>", r"\e \i \j \\", "\\", "a\\", "</s>\\e", "</s", "日本 🎉 [/INST", "x" * 50_000]
    rows = [(c, t, role, text) for c, text in enumerate(texts) for t, role in enumerate(["user", "assistant", None, "[/INST]"])]
    rows += [(0, 0, "user", "")]  # a repeated row
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    done = done.withColumn("learned", chat.learned_texts(F.col("formatted"), F.col("loss_spans")))
    got = {r.conv_id: r for r in done.collect()}
    for c, text in enumerate(texts):
        turns = [(role or "", text or "") for role in ["user"] * (2 if c == 0 else 1) + ["assistant", None, "[/INST]"]]
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].learned == [text or ""]
        assert got[c].formatted.count("</s>") == len(turns)


# --- pieces


def test_pieces_equal_the_library_without_dropout_and_decode_with_it(spark):
    from sentencepiece import SentencePieceProcessor

    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, own = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    texts = ["", "The cat sat.", "a  b\n\nc\t ", " lead", "①ﬁ 日本語", "▁ mark", "🎉 ok", "    ", " ".join(words(1, 3000))]
    plain = pieces.PieceEncoder(own, dropout=0.0)(texts, [0] * len(texts))
    assert all(p.tolist() == library.encode(t) for p, t in zip(plain, texts, strict=True) if "▁" not in t)
    first, again, other = (pieces.PieceEncoder(own, seed=s, dropout=0.2)(texts, [3] * len(texts)) for s in (1, 1, 2))
    assert [own.decode(p) for p in first] == texts
    assert [p.tolist() for p in first] == [p.tolist() for p in again]
    assert first[-1].tolist() != other[-1].tolist() != plain[-1].tolist()
    docs = odd_documents(spark)
    encoded = pieces.encode_documents(docs, model)
    assert encoded.columns == [*docs.columns, "token_ids"]
    assert {(r.doc_id, r.text) for r in pieces.decode_documents(encoded, model).collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}


def test_dropout_draws_every_occurrence_anew():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        own = pieces.PieceModel(f.read())
    word, long = "internationalisation", "internationalisation" * 6
    encoder = pieces.PieceEncoder(own, dropout=0.1)
    found = encoder([" ".join([word] * 300), " ".join([word] * 300), f"{long} {long}"], [1, 2, 3])
    assert [own.decode(f) for f in found[:2]] == [" ".join([word] * 300)] * 2 and found[0].tolist() != found[1].tolist()
    starts = np.flatnonzero([own.text[i].startswith(b" ") for i in found[0]])
    assert len({tuple(part.tolist()) for part in np.split(found[0], starts[1:])}) > 10
    # what is remembered changes nothing: each occurrence equals its word merged with its own draw
    keys = np.arange(500, dtype=np.uint64) * np.uint64(977)
    again = encoder._skipping(np.zeros(500, np.int64), [word], keys)
    whole, plain = own.segment([" " + word] * 500, keys, 0.1), own.segment([" " + word], 0, 0.0)[0]
    assert 0 < len(again) < 500 and all(whole[i] == plain for i in set(range(500)) - set(again.tolist()))


def test_long_runs_without_spaces_merge_like_short_ones(monkeypatch):
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        own = pieces.PieceModel(f.read())
    draw = random.Random(4)
    runs = [" " + "".join(draw.choices("aeinorst漢я☃"[:k], k=draw.randint(101, 300))) for k in (1, 3, 8, 11) for _ in range(5)]
    for dropout in (0.0, 0.1, 0.5):
        by_heap = own.segment(runs, 7 << 20, dropout)
        with monkeypatch.context() as m:
            m.setattr(pieces, "LONG_WORD", 10**9)
            assert own.segment(runs, 7 << 20, dropout) == by_heap


def test_a_merge_looks_up_only_the_pairs_it_makes(monkeypatch):
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        own = pieces.PieceModel(f.read())
    draw = random.Random(5)
    runs = [" " + "".join(draw.choices("aeinorst漢☃", k=draw.randint(0, 99))) for _ in range(200)]
    keys, looked_up, known = np.arange(200, dtype=np.uint64), [], own._known
    monkeypatch.setattr(own, "_known", lambda pairs: looked_up.append(len(pairs)) or known(pairs))
    merges = []
    found = own.segment(runs, keys, 0.1, merges)
    made = sum(len(word) for word, _ in merges)
    assert made > 1000 and sum(looked_up) <= sum(map(len, runs)) + 2 * made
    monkeypatch.setattr(pieces, "LONG_WORD", 0)
    assert own.segment(runs, keys, 0.1) == found


# --- near duplicates


def test_text_links_equal_brute_force(spark):
    draw, rows = random.Random(2), []
    for base in range(12):
        text = words(base, 120)
        for _ in range(12):
            edited = list(text)
            for at in draw.sample(range(120), draw.randint(0, 4)):
                edited[at] = "changed"
            rows.append((len(rows), " ".join(edited), "s"))
    rows += [(1000, None, "s"), (1001, "", "s"), (1002, "two words", "s"), (1003, "Two, WORDS!", "s"), (None, rows[0][1], "s")]
    docs = spark.createDataFrame(rows, DOCS)
    sets = [set(s.tolist()) for s in text_links._each_set(pa.array([r[1] for r in rows]))]
    near = {i: [j for j in range(len(rows) - 1) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows) - 1)}
    least = {i: i for i in near}
    for _ in near:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    for bound in (text_links.GROUP_SHINGLES, 400):  # in one task, and cut into blocks
        got = text_links.near_duplicates(docs, group_shingles=bound).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is None:
                assert r.n_links == 0 and r.kept
            else:
                i = next(k for k, row in enumerate(rows) if row[0] == r.doc_id)
                assert (r.n_links, r.class_id, r.kept) == (len(near[i]), rows[least[i]][0], least[i] == i)
    assert text_links.near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 8))
    x = np.concatenate([centres + draw.normal(scale=0.12, size=centres.shape) for _ in range(8)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist()), (901, None), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0, 2.0]), (905, [])]
    unit = np.concatenate([x, x[:1]]).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    mask = unit @ unit.T >= 0.95
    np.fill_diagonal(mask, False)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for cell in (vector_links.CELL_ROWS, 40):
        got = {r.vec_id: r for r in vector_links.near_duplicate_vectors(vectors, cell_rows=cell, block_rows=max(30, cell // 2)).collect()}
        assert [got[i].n_links for i in [*range(len(x)), 900]] == mask.sum(axis=1).tolist()
        assert all(got[i].component_id == got[j].component_id for i, j in zip(*np.nonzero(mask[:-1, :-1]), strict=True))
        assert all(got[i].n_links == 0 and got[i].kept for i in range(901, 906))


# --- personal data


def test_surrogates_keep_form_and_stay_distinct(spark):
    # invented personal data
    text = "Mr. John Smith, j.smith@mail.example, +1 (555) 555-0199, 4111 1111 1111 1111, 10.1.2.3, password=ab12cd34. Mrs. Smith too."
    made = surrogates.replace_entities(text, b"k", {})
    assert made == surrogates.replace_entities(text, b"k", {}) != surrogates.replace_entities(text, b"other", {})
    assert not any(part in made for part in ("John", "Smith", "j.smith", "555-0199", "4111 1111", "10.1.2.3", "ab12cd34"))
    assert made.startswith("Mr. ") and " Mrs. " in made
    surname = made.split(",")[0].split()[-1]
    assert made.count(surname) == 2
    for secret in ('TOKEN = "9233A8ECD04B"', "Password: hunter2hunter", "API_KEY=77aa88bb99cc"):  # made up for the test
        (row,) = surrogates.with_surrogates(spark.createDataFrame([(1, f"set {secret} here", "s")], DOCS), b"k").collect()
        assert re.split("[=:]", secret)[1].strip(' "') not in row.text and row.text.startswith("set " + re.match("[A-Za-z_]+", secret)[0])
    assert re.fullmatch("[0-9A-F]{12}", surrogates.surrogate(b"k", "secret", "9233A8ECD04B"))
    # an order number, the number of a book and a card between other numbers: made up for the test
    plain = "Order 1234567890123 shipped, ISBN 978-0-306-40615-8"
    assert surrogates.replace_entities(plain, b"k", {}) == plain
    between = surrogates.replace_entities("12 4111111111111111 27.65.93.188", b"k", {}).split()
    assert between[0] == "12" and between[1] != "4111111111111111" and between[2] != "27.65.93.188"
    iban = surrogates.surrogate(b"k", "iban", "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert iban[:2] == "DE" and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    # 150 first-given names cannot all have a name of their own from the short list: some are drawn again
    names = [w.capitalize() for w in dict.fromkeys(words(8, 170))]
    rows = [(i, f"Mr. {name} Miller called", "s") for i, name in enumerate(names)] + [(None, "Mr. Adam Miller", "s"), (999, None, "s"), (998, "clean text", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    sent, joined = (surrogates.with_surrogates(docs, b"k", most_sent=n).collect() for n in (10**6, 0))
    assert sorted(map(str, sent)) == sorted(map(str, joined))
    given = [r.text.split()[1] for r in sent if r.doc_id is not None and r.doc_id < 998]
    assert len(set(given)) == len(names) and not set(given) & set(names)
    assert {r.doc_id: r.text for r in sent}[998] == "clean text"


# --- labelled models


def labelled(spark, mark):
    draw = random.Random(6)
    rows = [(i, " ".join(words(i, 60) + mark(i % 5 == 0, draw)), "s") for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [(0, None), (1, 0)]
    return spark.createDataFrame([*rows, (1000, None, "s"), (1001, "", "s")], DOCS), spark.createDataFrame(labels, "doc_id bigint, label int")


def test_toxicity_finds_marked_texts(spark):
    docs, labels = labelled(spark, lambda bad, draw: draw.sample(["vile", "nasty", "foul", "rotten"], 2) if bad else [])
    model = toxicity.fit_toxicity(docs, labels, "label")
    scores = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i].score >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    assert scores[300].evidence[0].doc_id % 5 == 0 and scores[1000].score == scores[1001].score < 0.5
    assert toxicity.without_toxic(docs, model).count() == 322
    assert b"coinledger" not in pickle.dumps(model.parts())  # executors read it without the library
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0), "label")
    assert {r.score for r in toxicity.score_documents(docs, unlabelled).collect()} == {0.0}


def test_whole_texts_are_compared(spark):
    docs, labels = labelled(spark, lambda bad, draw: draw.sample(["vile", "nasty", "foul", "rotten"], 2) if bad else [])
    # made up: a toxic example without any word typical of toxic texts, its copy, and the copy with as many new words
    rare = " ".join(f"only{i}" for i in range(40))
    docs = docs.union(spark.createDataFrame([(2000, rare, "s"), (2001, rare, "s"), (2002, rare + " " + rare.replace("only", "new"), "s")], DOCS))
    model = toxicity.fit_toxicity(docs, labels.union(spark.createDataFrame([(2000, 1)], labels.schema)), "label")
    scores = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert scores[2001].score >= 0.5 and scores[2001].evidence[0].doc_id == 2000 and abs(scores[2001].evidence[0].cosine - 1) < 1e-5
    known, new = np.log(406 / 4) + 1, np.log(406 / 2) + 1  # in three of 405 documents, and in one
    assert abs(scores[2002].evidence[0].cosine - known / np.hypot(known, new)) < 1e-5
    assert 2001 not in {r.doc_id for r in toxicity.without_toxic(docs, model).collect()}


def test_example_search_is_exact():
    draw = np.random.default_rng(3)
    vectors = []
    for _ in range(1500):
        term = np.sort(draw.choice(30, draw.integers(1, 6), replace=False))
        weight = draw.random(len(term)) + 0.1
        vectors.append((term, weight / np.linalg.norm(weight)))
    index = toxicity.ExampleIndex(vectors, list(range(1500)), [i % 2 for i in range(1500)], 30)
    full = np.zeros((1500, 30))
    for i, (term, weight) in enumerate(vectors):
        full[i, term] = weight
    for term, weight in vectors[:60]:
        near = index.nearest(term, weight, 10)
        cosines = [n[0] for n in near for _ in range(int(n[2]))]  # equal vectors are one entry with several votes
        assert np.allclose(cosines[:10], np.sort(full[:, term] @ weight)[::-1][:10])
    assert index.skipped > 0 and index.compared > 0


def test_quality_tells_symbol_runs(spark):
    docs, labels = labelled(spark, lambda bad, draw: ["###", "$$$", "!!"] * 10 if bad else [])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels, "label").collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400)) >= 98


# --- benchmark passages


def test_passages_are_found_whole_and_edited(spark):
    items = [(i, " ".join(words(100 + i, 40))) for i in range(5)] + [(8, None), (9, "")]
    edited = items[1][1].replace("a", "x", 3)
    rows = [(0, f"Before it. {items[0][1].upper()}! After.", "s"), (1, f"so {edited} ends", "s"), (2, " ".join(words(7, 300)), "s"), (3, None, "s"), (4, "", "s")]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    for block in (contamination.BLOCK_BYTES, 300):
        assert sorted(map(tuple, contamination.find_passages(docs, bench, block).collect())) == [(0, 0, 0), (1, 1, 3)]
        assert {r.doc_id for r in contamination.without_passages(docs, bench, block).collect()} == {2, 3, 4}
    assert contamination.find_passages(docs, bench.limit(0)).count() == 0


def test_passages_are_found_in_scripts_without_spaces(spark):
    # made-up runs of characters, not sentences
    draw = random.Random(12)
    chinese, thai = ("".join(draw.choices(letters, k=60)) for letters in ("天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往", "กขคงจฉชซญดตถทนบปผพฟมยรลวสหอ"))
    around = "".join(draw.choices("秋收冬藏閏餘成歲律呂調陽", k=2000))
    edited = chinese[:20] + "雲" + chinese[21:45] + chinese[46:]
    rows = [(0, around + chinese + around, "s"), (1, around + edited + around, "s"), (2, around * 20, "s"), (3, f"abc{thai}abc", "s"), (4, chinese[:30], "s")]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, chinese), (2, thai)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in contamination.find_passages(docs, bench).collect()}
    assert set(found) == {(0, 1), (1, 1), (3, 2)} and found[0, 1] == found[3, 2] == 0 < found[1, 1]
    assert {r.doc_id for r in contamination.without_passages(docs, bench).collect()} == {2, 4}
    assert contamination.find_passages(docs.limit(0), bench).count() == contamination.without_passages(docs.limit(0), bench).count() == 0


def test_least_distance_equals_the_table_method():
    draw = random.Random(1)
    for _ in range(300):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(low, 15))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, c in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != c)))
            row = new
        assert contamination.least_distance(item, text) == min(row)
