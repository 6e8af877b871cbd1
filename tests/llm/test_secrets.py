"""The secret scan against plain regular expressions, and its network on held-out findings.  All credentials are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast.llm import secrets
from aircast.llm.secrets import fit_secrets, pattern_findings, scan_secrets

HEX_KEY = "0123456789abcdef0123"
TEXTS = [
    None, "", " \n", f"password={HEX_KEY}", f'ü Token = "{HEX_KEY}" é', "secret: token: abcdefghijklmnop",
    "token=password=abcdefghijklmnop", "API_KEY:abcdefghijk", "apikey: 'Abcdefghijkl'", "paſſword=abcdefghijklmnop",
    "AKIA" + "A" * 13, "AKIA" + "B" * 14 + "c", "xAKIAAKIA" + "1" * 12, "€" * 50 + " AKIA" + "7Q" * 8, "deadbeef" * 2,
    "DEADBEEF" * 2, "g0123456789abcdefg-0123456789abcdef", "password =\t" + HEX_KEY, "a" * 70_000 + " secret=" + "zZ9" * 5_000,
    "mot de passe 東京 token:" + HEX_KEY + "." + HEX_KEY, f"password={HEX_KEY}",
]


def by_hand(text):
    text, found = text or "", []
    names = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n)
                             for n in ("password", "passwd", "secret", "token", "api_key", "apikey")) + ")"
    for m in re.finditer(names + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] * (len(m[1]) >= 12)
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(secrets.KINDS[k], s, e) for s, k, e in sorted(found)]


def made_up_rows(n: int, seed: int):
    """Sentences of random words; every third holds a made-up key or password, others hold addresses or long words."""
    rng = random.Random(seed)

    def letters(k, of="abcdefghijklmnopqrstuvwxyz"):
        return "".join(rng.choices(of, k=k))
    rows = []
    for i in range(n):
        words = [letters(rng.randint(2, 9)) for _ in range(20)]
        kind = i % 6
        words[10] = (f"password={letters(18, '0123456789abcdef')}" if kind == 0 else
                     "AKIA" + letters(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") if kind == 1 else
                     f"{letters(8)}.{i % 90}@mail.example.com" if kind == 2 else
                     letters(rng.randint(12, 20)) if kind == 3 else f"{letters(6)}-{letters(9)}" if kind == 4 else "plain")
        rows.append((i, " ".join(words), 1.5))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_secrets(pattern_findings(spark.createDataFrame(made_up_rows(3000, 1), "doc_id long, text string, score double")))


@pytest.mark.parametrize("positions", [1 << 18, 100])
def test_pattern_findings_equal_regular_expressions(spark, model, monkeypatch, positions):
    monkeypatch.setattr(secrets, "POSITIONS", positions)
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, findings string, kind string"), model)
    assert found.columns == ["doc_id", "text", "kind", "findings"]
    for r in found.collect():
        own = [(f.kind, f.start, f.end) for f in r.findings]
        assert [f for f in own if f[0] != "learned"] == by_hand(r.text), r.text[:80]
        assert all(0 <= f.score <= 1 for f in r.findings)


def test_responses_do_not_depend_on_how_texts_are_cut(model, monkeypatch):
    data = np.frombuffer((" ".join(t for _, t, _ in made_up_rows(50, 3)) + "x1" * 900).encode(), np.uint8)
    start, end = secrets.candidates(data)
    low, high = np.zeros_like(start), np.full_like(start, len(data))
    whole = secrets.responses(model, data, start, end, low, high)
    monkeypatch.setattr(secrets, "POSITIONS", 37)
    assert np.array_equal(whole, secrets.responses(model, data, start, end, low, high))


def test_network_finds_held_out_secrets(spark, model):
    schema = "doc_id long, text string, score double"
    known = scan_secrets(spark.createDataFrame(made_up_rows(1200, 2), schema), model).collect()
    assert np.mean([f.score >= model.threshold for r in known for f in r.findings if f.kind != "learned"]) > 0.95
    assert np.mean([any(f.kind == "learned" for f in r.findings) for r in known if r.doc_id % 6 >= 2]) < 0.01
    # Most keys are found where no pattern matches: another prefix or name, and digits that are not hexadecimal.
    rows = [(i, re.sub("(=[0-9a-f]{9})[0-9a-f]", r"\1k", t.replace("AKIA", "ASIA").replace("password", "kennwort")), s)
            for i, t, s in made_up_rows(1200, 2) if i % 6 < 2]
    found = scan_secrets(spark.createDataFrame(rows, schema), model).collect()
    assert np.mean([[f.kind for f in r.findings] == ["learned"] for r in found]) > 0.5


def test_every_document_is_learned_from(spark):
    # Made-up words, another one in each document.
    word = F.translate(F.lpad(F.col("id").cast("string"), 14, "0"), "0123456789", "ghijklmnop")
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), word.alias("text"))
    assert pattern_findings(docs).count() == 21_000


def test_network_learned_in_blocks_finds_held_out_secrets(spark):
    schema = "doc_id long, text string, score double"
    findings = pattern_findings(spark.createDataFrame(made_up_rows(6000, 1), schema))
    model = fit_secrets(findings, block_findings=1500)
    assert np.array_equal(model.filters, fit_secrets(findings.repartition(3), block_findings=1500).filters)
    known = scan_secrets(spark.createDataFrame(made_up_rows(1200, 2), schema), model).collect()
    assert np.mean([f.score >= model.threshold for r in known for f in r.findings if f.kind != "learned"]) > 0.95
    assert np.mean([any(f.kind == "learned" for f in r.findings) for r in known if r.doc_id % 6 >= 2]) < 0.01


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_secrets(pattern_findings(empty))
    assert scan_secrets(empty, model).count() == 0
    rows = spark.createDataFrame([(1, f"password={HEX_KEY}")], "doc_id long, text string")
    assert [f.kind for f in scan_secrets(rows, model).first().findings] == ["assign", "hex"]
