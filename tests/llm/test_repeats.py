"""Removal of repeated strings against a plain search for every window; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from meteoflow.llm import repeats


def expected(rows, window=200, keep_first=False):
    places = defaultdict(list)
    texts = sorted((-(1 << 63) if doc_id is None else doc_id, i, (text or "").encode()) for i, (doc_id, text) in enumerate(rows))
    for at, (_, _, text) in enumerate(texts):
        for i in range(len(text) - window + 1):
            places[text[i:i + window]].append((at, i))
    gone = [np.zeros(len(t), bool) for _, _, t in texts]
    for found in places.values():
        for at, i in found[keep_first:] if len(found) > 1 else []:
            gone[at][i:i + window] = True
    out = []
    for (_, row, text), g in zip(texts, gone, strict=True):
        left = np.frombuffer(text, np.uint8)[~g].tobytes()
        spans = int(np.sum(np.diff(np.append(False, g).astype(int)) == 1))
        out.append((row, rows[row][0], len(text), int(g.sum()), spans, hashlib.sha256(left).hexdigest(), left))
    return [r[1:] for r in sorted(out)]


def by_row(found):
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_previous_factors_match_a_plain_search():
    random = np.random.default_rng(1)
    for _ in range(200):
        text, depth = random.integers(0, 2, int(random.integers(1, 60))).astype(np.uint8), int(random.integers(1, 20))
        length, source = repeats.Suffixes(text, depth).previous_factors(np.arange(len(text)))
        for i in range(len(text)):
            common = [next(k for k in range(depth + 1) if k == depth or i + k == len(text) or text[i + k] != text[j + k]) for j in range(i)]
            assert length[i] == max(common, default=0)
            assert length[i] == 0 or source[i] < i and common[source[i]] == length[i]


@pytest.mark.parametrize("keep_first", [False, True])
def test_stored_documents(spark, small_dir, keep_first):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = repeats.drop_repeated_strings(docs.repartition(3), keep_first=keep_first)
    assert by_row(found) == sorted(expected(rows, keep_first=keep_first), key=repr)


@pytest.mark.parametrize("often", [0, 3, 2000])
def test_odd_rows(spark, monkeypatch, often):
    monkeypatch.setattr(repeats, "OFTEN", often)
    monkeypatch.setattr(repeats, "INDEX", 4000)
    monkeypatch.setattr(repeats, "CHUNK", 700)
    random = np.random.default_rng(2)
    passage = "".join(random.choice(list("abcdé \n"), 90))
    texts = [None, "", "x", "short é", "0" * 3000, "0" * 41, "ab" * 400, "abc" * 300 + "abd" * 20, passage, passage[:60] + passage[20:], passage * 3]
    texts += ["".join(random.choice(list("vwxyz"), int(random.integers(0, 60)))) + passage[int(random.integers(0, 40)):] + "".join(random.choice(list("vwxyz"), 30))
              for _ in range(30)]
    texts += ["".join(random.choice(list("ab"), 3000))]
    rows = [(None if i == 3 else i, t) for i, t in enumerate(texts)] + [(7, "other " + passage), (9, "q" * 50)]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, version long, start string, n long").repartition(4)
    for keep_first in (False, True):
        found = repeats.drop_repeated_strings(docs.where("doc_id is null or doc_id <> 7") if keep_first else docs, 40, keep_first)
        own = [r for r in rows if r[0] != 7] if keep_first else rows
        assert by_row(found) == sorted(expected(own, 40, keep_first), key=repr)
    assert repeats.drop_repeated_strings(docs.where("false")).collect() == []
    same = spark.createDataFrame([(1, "r" * 250), (1, "r" * 250)], "doc_id long, text string")
    assert {r.n_removed for r in repeats.drop_repeated_strings(same, keep_first=False).collect()} == {250}
