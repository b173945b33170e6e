"""The secret scan on made-up credentials and on the tables' own."""

from __future__ import annotations

import os
import random
import re

from peerlens.llm.secrets import FEATURES, clear_findings, document_secrets, find_candidates, judge, scan_for_secrets


def made_up(seed, n):
    """Invented texts with one credential, card number, address or build name each, and whether it is a secret."""
    rng = random.Random(seed)
    code = lambda k, letters: "".join(rng.choice(letters) for _ in range(k))
    rows = []
    for i in range(n):
        kind = i % 5
        text = [lambda: f'set token = "{code(40, "0123456789abcdef")}" and go', lambda: f"my password: {code(24, 'ABCdefGHIjkl0123456789')}7 ok",
                lambda: f"card 1{code(15, '0123456789')} was used", lambda: f"see https://example.com/a/article-number-{code(6, '0123456789')}/view here",
                lambda: f"the file release-candidate-build-{code(3, '0123456789')} is old"][kind]()
        rows.append((i, text, kind < 2))
    return rows


def test_held_out_findings(spark):
    train, test = made_up(1, 400), made_up(2, 200)
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, secret boolean")
    labelled = find_candidates(frame(train), ["release", "build"]).join(frame(train).select("doc_id", "secret"), "doc_id").selectExpr("*", "double(secret) as label")
    got = judge(find_candidates(frame(test), ["release", "build"]), labelled).collect()
    truth = {i: secret for i, _, secret in test}
    assert len({r.doc_id for r in got}) == len(test)
    assert sum((r.probability >= 0.5) == truth[r.doc_id] for r in got) >= 0.98 * len(got)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "no candidate", None), (None, 'token="0123456789abcdef0123"', "a"), (5, "x1" * 20_000, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, candidate string")
    assert {r.doc_id for r in scan_for_secrets(df).collect()} == {None, 5}
    assert scan_for_secrets(df.limit(0)).count() == 0
    assert set(FEATURES) <= set(clear_findings(find_candidates(df, [])).columns)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    want = {(r.doc_id, x) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect() for x in re.findall(r'(?i)token = "([0-9a-f]{40})"', r.text or "")}
    got = document_secrets(spark, folder)
    assert {(r.doc_id, r.candidate) for r in got.where("secret").collect()} == want and got.count() > len(want)
