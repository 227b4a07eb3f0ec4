"""Text operators against direct readings of their rules, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import bpe, language_id, license_scan, ngram_join, packing, quotes, token_store, toxicity

WORDS = "amber brook cedar delta ember frost grove haven inlet jade knoll larch".split()


def sentence(seed: int, n: int, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


#: Null, empty, blank, odd characters, special tokens, one long word, repeated rows, a long text.
ODD = [None, "", " \n\t", "Ünï©ode ΑΣ'S <|endoftext|> 12,5", "\x1cab\x1d c", "a" * 700, sentence(1, 40), sentence(1, 40), sentence(2, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


@pytest.fixture(scope="module")
def expected_ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return library, [library.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_segment_tree_encoding_equals_the_library(docs, expected_ids):
    library, ids = expected_ids
    for row in bpe.encode_texts(docs).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        assert row.decoded == library.decode(ids[row.doc_id], skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, expected_ids, scratch_dir):
    path = os.path.join(scratch_dir, "token-files")
    token_store.write_token_ids(docs, path, end_id=2)
    start = 0
    for row in token_store.read_token_ids(spark, path).orderBy("doc_id").collect():
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids[1][row.doc_id] + [2]
        start += len(row.ids) // 4


def test_packing_places_every_token_once(docs, expected_ids):
    rows = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    end = {}
    for row in rows:
        assert row.offset == end.get(row.sequence_id, 0)
        end[row.sequence_id] = row.offset + row.length
        ids = (expected_ids[1][row.doc_id] + [0])[row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    total = sum(len(x) + 1 for x in expected_ids[1])
    assert sum(end.values()) == total and max(end.values()) <= 2048
    assert len(end) == -(-total // 2048)


def test_plan_is_near_the_bound_and_covers_all_ranks():
    rng = np.random.default_rng(0)
    lengths = np.clip(rng.lognormal(6, 1, 20_000).astype(int), 1, 2048)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_sequences(counts, 2048)
    for length, n in counts.items():
        own = sorted((p.first_rank, p.count) for p in plan if p.length == length)
        assert own[0][0] == 0 and sum(c for _, c in own) == n
    sequences = max(p.first_sequence + -(-p.count // p.each) for p in plan)
    assert sequences <= 1.01 * lengths.sum() / 2048 + 1


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    texts = list(ODD)
    for seed in range(12):
        words = sentence(seed, 30 + 15 * seed).split()
        for change in range(6):
            copy = list(words)
            for i in range(change):
                copy[(7 * i + seed) % len(copy)] = f"new{change}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        last = max(1, len(words) - size + 1)
        sets.append({tuple(words[i : i + size]) for i in range(last)} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table, size, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_heavy_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_NGRAMS", 100)
    base = sentence(5, 200).split()
    texts = [" ".join([*base[:i], f"w{i}", *base[i + 1 :]]) for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.near_duplicates(table, 3, 90).collect()} == {0}


def test_license_places_and_labels(spark):
    rows = [
        (0, "Released UNDER the MIT-license. x cc by nc\ncc by nc"),
        (1, "This work is licensed under the GNU General Public License, version 3."),
        (2, "a smith license"),
        (3, None),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == (12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert got[1] == (12, 0, None, None, "", "gpl-3", 1.0)
    assert got[2] == (3, 0, None, None, "", "", 0.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)


def test_license_notices_cross_lines(spark):
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
    texts = {
        "This program is distributed under the GNU Lesser General\nPublic License version 3": "lgpl-3",
        sentence(3, 500) + "\n" + gnu.format("", 3) + sentence(4, 500): "gpl-3",
        gnu.format("", 2): "gpl-2",
        gnu.format("Affero ", 3): "agpl-3",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software": "mit",
        f"released {sentence(5, 90)} under the {sentence(6, 90)} mit license": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in sorted(license_scan.scan_licenses(table).collect())] == list(texts.values())


def test_quotes_lead_to_the_message_they_come_from(spark):
    # made-up mail exchange
    rows = [
        (1, 0, "user", "Shall we meet?\nAt noon."),
        (1, 1, "user", "I am away."),
        (1, 2, "user", "On Monday Kim wrote:\n> shall  we meet?\nYes."),
        (1, 3, "user", "> Yes.\n> > At noon.\nGood."),
        (1, 4, "user", "> nobody said this\nOh?"),
        (None, 5, "user", None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r for r in quotes.link_quotes(table).collect()}
    assert [got[i].reply_to for i in range(6)] == [None, None, 0, 2, None, None]
    assert [(got[i].thread, got[i].depth) for i in range(5)] == [(0, 0), (1, 0), (0, 1), (0, 2), (4, 0)]
    assert got[2].content == "Yes." and got[3].content == "Good." and got[5].content is None


def test_languages_are_told_apart(spark):
    other = "søvn brød grønn fjære måne kjøkken håndkle skygge".split()
    rows = [(i, sentence(i, 30, other if i % 2 else WORDS), "no" if i % 2 else "en") for i in range(60)]
    table = spark.createDataFrame([*rows, (60, None, None), (61, "123 !", None), (62, "漢字仮名交じり文" * 30, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(table, table.where("doc_id < 40")).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows)
    assert got[60].lang_pred == got[61].lang_pred == "und" and got[60].score == 0
    assert got[62].rejected
    nothing = language_id.identify_languages(table, table.where("lang = 'none'")).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_languages_with_many_letter_sequences_are_known_whole(spark, monkeypatch):
    # made-up texts in 3,000 letters, with about 300,000 different sequences
    rng = np.random.default_rng(0)
    many = ["".join(map(chr, rng.integers(0x4E00, 0x4E00 + 3000, 1000))) for _ in range(300)]
    rows = [*((i, text, "zh") for i, text in enumerate(many)), *((300 + i, sentence(i, 30), "en") for i in range(30))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole = sorted(language_id.identify_languages(table, table).collect())
    assert all(r.lang_pred == lang and not r.rejected for r, (_, _, lang) in zip(whole, rows, strict=True))
    monkeypatch.setattr(language_id, "PART_GRAMS", 100_000)
    split = sorted(language_id.identify_languages(table, table).collect())
    for one, other in zip(whole, split, strict=True):
        assert one[:2] == other[:2] and one.rejected == other.rejected
        assert one.nats_per_letter == pytest.approx(other.nats_per_letter, rel=1e-6)


def test_toxic_texts_are_found_from_confirmed_and_unlabelled_ones(spark):
    # "grubbish" stands for an insult in these made-up texts
    rows = [(i, sentence(i, 25) + (" grubbish oaf" if i % 5 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.clean_documents(table, labels).collect()}
    assert kept == {i for i in range(401) if i % 5 or i == 400}


def test_score_without_examples_is_the_share_of_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(11, 1), (12, 1), (13, 1), (14, 0)], "doc_id long, toxic int")
    scores = [r.score for r in docs.select(toxicity.toxicity_scorer(docs, labels)("text").alias("score")).collect()]
    assert all(abs(score - 0.75) < 1e-9 for score in scores)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        bpe.encode_texts(empty),
        packing.pack_documents(empty),
        ngram_join.near_duplicates(empty),
        license_scan.scan_licenses(empty),
        language_id.identify_languages(empty, empty),
        toxicity.clean_documents(empty, labels),
    ):
        assert result.count() == 0
