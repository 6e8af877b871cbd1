"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aircast.llm import jaccard, language, licences, neighbours, packing, rules, warc, words
from aircast.llm.components import components
from aircast.llm.files import read
from aircast.llm.jaccard import similar_documents
from aircast.llm.language import fit_languages, identify_language
from aircast.llm.licences import scan_licences
from aircast.llm.mixing import cheapest_flow, mix_sources, share_out
from aircast.llm.neighbours import nearest
from aircast.llm.quality import fit_quality, score_quality
from aircast.llm.rules import apply_rules
from aircast.llm.shards import Tokenizer, permuted, write_shards

ODD = [None, "", "  \n\t", "one", "one two three four", "Ünï cödé " * 3, "x" * 70_000 + " y", "a\x0bb\x1cc　d"]


def made_up_words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, extra=""):
    return spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, size double")


@pytest.mark.parametrize("block", [1, 64, 1 << 21])
def test_words_are_runs_outside_ascii_white_space(block):
    found = [[b.data[b.start[k]:b.end[k]].tobytes() for k in range(b.words[i], b.words[i + 1])]
             for b in words.blocks(pa.array(ODD), block) for i in range(len(b))]
    assert found == [(t or "").encode().split() for t in ODD]


def shingle_set(text: str | None) -> frozenset:
    own = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
           for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(zip(*(own[k:] for k in range(5)))) if len(own) >= 5 else frozenset([tuple(own)] if own else [])


@pytest.mark.parametrize("long", [jaccard.LONG, 7])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, long):
    monkeypatch.setattr(jaccard, "LONG", long)
    rng = random.Random(5)
    base = made_up_words(rng, 90)
    texts = [*ODD, "one TWO three four"]
    for _ in range(60):  # near copies at every distance from the first text
        own = list(base)
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(len(own))] = "".join(rng.choices("xyz", k=6))
        texts.append(" ".join(own[rng.randint(0, 6):]))
    common = " ".join(made_up_words(rng, 12))
    texts += [common + " " + " ".join(made_up_words(rng, 40)) for _ in range(30)] + texts[20:25]
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert similar_documents(table(spark, texts).limit(0)).count() == 0


def test_long_lists_are_split_into_bounded_blocks(spark):
    # One list of 400 documents: 300 in one component, the others each on their own.
    rows = [(5, 1 + i % 9, i, 40, 0, 0 if i < 300 else i) for i in range(400)] + [(6, 1, i, 40, 0, 0) for i in range(90)]
    entries = (spark.createDataFrame(rows, "run long, part int, id long, n int, position int, root long")
               .withColumns({c: F.lit(0).cast("long") for c in jaccard.PARITY}))
    lists = {}
    for r in jaccard._block_pairs(entries, 50).collect():
        lists.setdefault(r.run, []).append(r)
    assert len(lists) == 2 * 8 and max(map(len, lists.values())) < 200
    met = {frozenset((a.id, b.id)) for own in lists.values() for a in own if a.part == jaccard.ASKS
           for b in own if b.part != jaccard.ASKS and a.root != b.root}
    assert met == {frozenset((a, b)) for a in range(300, 400) for b in range(400) if a != b}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    name = rng.sample(range(10_000), 3000)
    links = [(name[i], name[i + 1]) for i in range(999)] + [(name[1000], name[i]) for i in range(1001, 2500)]
    rng.shuffle(links)
    want = {x: min(own) for own in (name[:1000], name[1000:2500]) for x in own if x != min(own)}
    found = components(spark.createDataFrame(links, "a long, b long").repartition(40)).collect()
    assert len(found) == len(want) and {r.node: r.root for r in found} == want


def test_rule_counts_equal_plain_python(spark):
    rng = random.Random(3)
    line = " ".join(made_up_words(rng, 9))
    texts = [*ODD, f"{line}\n{line}\n #\n#\n \n{line}", " ".join(made_up_words(rng, 60)), "a b c a b c a b c d | <"]
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for r in apply_rules(table(spark, texts), labels).collect():
        text = texts[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(own, own[1:], own[2:]))
        inside = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(own) < 50 or 2 * len(inside) > len(own)) and r.kept == (not r.base_failed)


def test_classifier_rules_and_language_on_held_out_rows(spark):
    # Invented prose in two alphabets of habits; every eleventh text, as anomalies are few, has symbols in it.
    rng = random.Random(11)
    rows = []
    for i in range(400):
        own = made_up_words(rng, 80, "aeioulmn" if i % 2 else "stkrpzye")
        poor = i % 11 == 0
        rows.append((i, " ".join(w + "#" * rng.randint(1, 9) if poor else w for w in own), "one" if i % 2 else "two", int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id < 300")
    model = fit_quality(docs.select("doc_id", "text"), labels)
    scored = score_quality(docs, model).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    judged = apply_rules(docs, labels).where("doc_id >= 300").collect()
    assert not any(r.kept for r in judged if r.quality == 0)
    assert np.mean([r.kept for r in judged if r.quality == 1]) > 0.9
    languages = identify_language(docs, fit_languages(docs.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert np.mean([r.lang_pred == r.lang for r in languages]) > 0.95
    odd = table(spark, [*ODD, "123 456"])
    found = {r.doc_id: r for r in identify_language(odd, fit_languages(docs)).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 8)) and found[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert identify_language(odd, fit_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_rules_learn_from_every_labelled_document(spark):
    # Made-up words; the poor texts, with symbols in them, are the last 500 of 20,500 in an order by hash.
    pick = F.xxhash64("id", F.lit(rules.SEED))
    least = spark.range(20_500).select(pick.alias("pick")).orderBy(F.desc("pick")).limit(500).agg(F.min("pick")).first()[0]
    words = F.transform(F.sequence(F.lit(1), F.lit(60)),
                        lambda i: F.concat(F.hex(F.xxhash64("id", i)), F.when(pick >= least, "##").otherwise("")))
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"),
                                      (pick < least).cast("int").alias("quality"))
    judged = apply_rules(docs, docs.select("doc_id", "quality")).groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, judged))
    assert kept[0] == 0 and kept[1] > 0.95
    assert rules.fit_forest(docs, docs.select("doc_id", "quality")).threshold != rules.UNLABELLED_THRESHOLD


def test_rules_notice_anomalies_without_labels(spark):
    # Invented prose; one text in fifty is full of capitals, marks and symbols.
    rng = random.Random(14)
    texts = [" ".join((w.upper() + "#!?" * 3) if i % 50 == 7 else w for w in made_up_words(rng, 80)) for i in range(500)]
    docs = table(spark, texts)
    judged = apply_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert not any(r.kept for r in judged if r.doc_id % 50 == 7)
    assert np.mean([r.kept for r in judged if r.doc_id % 50 != 7]) > 0.98
    assert apply_rules(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_languages_are_not_learned_from_openings(spark):
    # Invented texts that all open alike for longer than their share of a reference.
    rng = random.Random(13)
    opening = " ".join(made_up_words(rng, 400))
    rows = [(i, opening + " " + " ".join(made_up_words(rng, 1500, "aeioulmn" if i % 2 else "stkrpzye")), "one" if i % 2 else "two")
            for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs.where("doc_id >= 130"), fit_languages(docs.where("doc_id < 130"))).collect()
    assert all(r.lang_pred == r.lang for r in found)
    assert language._share(b"abcdef", 2, 3) == b"de" and language._share(b"abc", 9, 5) == b"abc"


def test_rules_stage_learns_from_documents_that_an_earlier_stage_dropped(spark, workdir):
    # Invented prose; every eleventh text has symbols in it, and no labelled one of these reaches the stage.
    rng = random.Random(12)
    rows = [(i, " ".join(w + "#" * rng.randint(1, 9) if i % 11 == 0 else w for w in made_up_words(rng, 80)))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    (docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 11 != 0) quality")
     .write.parquet(os.path.join(workdir, "labels.parquet")))
    left = docs.where("doc_id % 11 != 0 or doc_id >= 300")
    kept = {r.doc_id for r in corpus_pipeline.check_rules(spark, left, workdir).collect()}
    assert not any(i % 11 == 0 for i in kept) and len(kept) > 0.9 * 363


def test_nearest_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 24)).round(3)
    rows[40:80] = rows[40]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(900, None), (910, [0.0] * 24), (920, [float("nan")] * 24), (930, [None] * 24), (940, [float("inf")] * 24)]
    got = {}
    for r in nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert set(got) == set(range(0, 300, 10))
    hits = 0
    for q, found in got.items():
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -9
        best = np.lexsort((np.arange(300), -cosine))[:5]
        hits += len(set(best) & {v for v, _ in found.values()})
        assert all(abs(s - unit[v] @ unit[q]) < 1e-9 for v, s in found.values()) and sorted(found) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * len(got)
    assert [got[40][k][0] for k in range(1, 6)] == [41, 42, 43, 44, 45]
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).count() == 0


def test_nearest_does_not_depend_on_the_parts(spark, monkeypatch):
    rng = np.random.default_rng(7)
    data = [(i, [float(x) for x in rng.normal(size=16 if i % 3 else 5)]) for i in range(400)]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    whole = nearest(rows, F.col("vec_id") % 8 == 0, 3).collect()
    monkeypatch.setattr(neighbours, "NUMBERS_PER_PART", 400)
    monkeypatch.setattr(neighbours, "CODES_AT_ONCE", 7)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 3)
    split = nearest(rows, F.col("vec_id") % 8 == 0, 3).collect()
    key = lambda r: (r.query_id, r.rank)
    same = sum(a.vec_id == b.vec_id for a, b in zip(sorted(whole, key=key), sorted(split, key=key)))
    assert len(whole) == len(split) == 150 and same >= 0.95 * 150


def test_mix_meets_targets(spark):
    assert share_out([10, 100, 100], [5, 2, 1], 210, 2) == pytest.approx([20, 380 / 3, 190 / 3])
    # The second group can serve both sources and makes way for the first one's only outlet.
    assert cheapest_flow([10, 10], [10, 10], [[0], [0, 1]], 2) == [10, 10]
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "b", "é", None])) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, "a")], "doc_id long, text string, source string")
    got = mix_sources(docs, F.array("source")).collect()
    assert len(got) == 301 and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", "é", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r.size for r in own)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(got, key=str) == sorted(mix_sources(docs, F.array("source")).collect(), key=str)
    assert mix_sources(docs.limit(0), F.array("source")).count() == 0


def test_packing_fits_everything_once(spark):
    rng = random.Random(4)
    sizes = [rng.choice([0, 3, 40, 700, 5000, 20_000]) + rng.randint(0, 9) for _ in range(500)]
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)] + [(900, None)], "doc_id long, words long")
    rows = packing.pack_documents(docs, F.col("words"), group=200).toPandas()
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: s for i, s in enumerate(sizes) if s}
    for _, own in rows.sort_values("offset").groupby("sequence"):
        assert (own.offset.to_numpy()[1:] == own.length.cumsum().to_numpy()[:-1]).all() and own.offset.iloc[0] == 0
        assert own.capacity.nunique() == 1 and own.length.sum() <= own.capacity.iloc[0]
        assert own.capacity.iloc[0] == min(x for x in packing.LENGTHS if x >= own.length.sum())


def test_sequence_lengths_follow_the_pieces_still_to_be_placed():
    sizes = np.array([600] * 3000 + [300] * 30)
    own, _, capacity = packing.pack(sizes)
    _, first = np.unique(own, return_index=True)
    assert sizes.sum() > 0.87 * capacity[first].sum()


def test_archive_round_trip_and_lookup(spark):
    html = ["<p>é</p>", "", None, "same", "same", "x" * 100_000, "same"]
    pages = spark.createDataFrame([(i, f"http://B.example.com:80/p{i % 3}#f", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    directory = warc.write_archive(pages, "2024-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archive(directory).collect()}
    assert len(rows) == 7 and {i: r.refers_to for i, r in rows.items() if r.refers_to is not None} == {1: 2, 3: 6, 4: 6}
    for i, h in enumerate(html):
        assert rows[i].payload_bytes == len((h or "").encode())
        assert rows[i].payload is None if rows[i].refers_to else rows[i].payload == (h or "").encode()
    assert rows[5].payload_digest == __import__("base64").b32encode(hashlib.sha1(html[5].encode()).digest()).decode()
    assert {r.page_id for r in warc.read_archive(directory, ["com,example,b)/p1"]).collect()} == {1, 4}
    assert warc.read_archive(directory, ["com,example,b)/p9"]).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(total):
    assert sorted(permuted(np.arange(total), total)) == list(range(total))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_shards_hold_every_text_once(spark):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["a  b\n c", " lead and trail ", "It's 12, or\n\nnot", "", "word " * 3000, None, "é ü"]
    for t in filter(None, texts):
        assert tokenizer.encode(t)[:-2] == tokenizer.tokens(t)
    rows = write_shards(table(spark, texts), sequence=64, per_shard=16).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    found = []
    for r in rows:
        file = read(r.file)
        file.seek(r.offset)
        found.append(np.frombuffer(file.read(128), np.uint16))
    tokens = np.concatenate(found)
    expected = np.concatenate([np.frombuffer(tokenizer.encode(t), np.uint16) for t in texts if t is not None])
    end = tokenizer.end
    assert np.array_equal(np.bincount(tokens[tokens != end]), np.bincount(expected[expected != end]))


def test_every_known_sentence_has_a_clue():
    for sentence in licences.SENTENCES.values():
        assert any(clue in word for clue in licences.CLUES for word in sentence.split()), sentence


def test_licences_by_name_header_and_identifier(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
           "# (at your option) any later version.\n")
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "It is not licensed under the MIT License.": [],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including': ["MIT"],
        gpl.format("", 3): ["GPL-3.0"], gpl.format("", 2): ["GPL-2.0"], gpl.format("Lesser ", 2.1): ["LGPL-2.1"],
        gpl.format("Affero ", 3): ["AGPL-3.0"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"], "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "The data are released under CC0 1.0.": ["CC0-1.0"], "Distributed under the terms of the ISC license.": ["ISC"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Released\nunder MIT.": ["MIT"], "Released under MIT.": ["MIT"], "License: MIT": ["MIT"], 'license="Apache 2.0"': ["Apache-2.0"],
        "It was never licensed under the MIT license.": [], "It isn't released under the MIT license.": [],
        "It is subject to the terms of the MIT License.": ["MIT"], "Published under the MIT licence.": ["MIT"],
        "They license MIT students.": [], "All rights reserved.": ["Proprietary"],
        "Copyright (c) 2020, Example Org\nAll rights reserved.\n" + bsd: ["BSD-2-Clause"],
        "Copyright (c) 2020, Example Org\nAll rights reserved.\n" + bsd + "\n3. Neither the name of Example Org nor the names "
        "of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific "
        "prior written permission.": ["BSD-3-Clause"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n": ["LGPL-2.1"],
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
    }
    got = {r.doc_id: r.licences for r in scan_licences(table(spark, list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


LICENCES_SQL = """
SELECT doc_id, text LIKE '%Released under the MIT License.%' AS mit,
       text LIKE '%Licensed under CC BY-NC 4.0.%' AS nc FROM documents
"""


def test_licences(spark, data_root):
    texts = ["Intro.\nReleased under the MIT License.\nAll rights reserved.", None, "", "the mit licence of texts",
             'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\n'
             "compliance with the License. You may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0"]
    got = {r.doc_id: r.licences for r in scan_licences(table(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: [], 2: [], 3: [], 4: ["Apache-2.0"]}
    from tests.helpers import duck
    root = os.path.join(data_root, "sf0.01")
    want = {r.doc_id: (r.mit, r.nc) for r in duck(root, LICENCES_SQL).itertuples()}
    rows = scan_licences(spark.read.parquet(os.path.join(root, "documents.parquet"))).collect()
    assert {r.doc_id: ("MIT" in r.licences, "CC-BY-NC-4.0" in r.licences) for r in rows} == want
