"""Collocations against a plain count of all phrases; the texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def expected(rows, longest=3, min_count=10, covered=50, top=2000):
    """Every step as the docstring states it, with Python integers."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        longer = Counter()
        for p, n in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], n)
        scored = []
        for p, a in often.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_index_counts_every_phrase_from_both_sides():
    random = np.random.default_rng(5)
    for size in (1, 2, 50, 3000):
        text = random.integers(0, 6, size)
        index = collocations.PhraseIndex(text, 5)
        for length, right in enumerate((True, False, False, True), 2):
            index.extend(right)
            plain = Counter(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(text, length).tolist() if 0 not in w) if size >= length else {}
            assert {tuple(w): n for w, n in zip(index.words.tolist(), index.counts.tolist(), strict=True)} == plain


def test_order_falls_back_for_wide_keys():
    keys = [np.array([3, 1, 3, 1]) << 40, np.array([1, 5, 0, 5]) << 40]
    assert collocations.ordered(*keys).tolist() == [1, 3, 2, 0]


@pytest.mark.parametrize("options", [{}, {"longest": 5, "min_count": 3, "covered": 80, "top": 40}])
def test_matches_a_plain_count(spark, small_dir, odd_dir, monkeypatch, options):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").unionByName(spark.read.parquet(f"{odd_dir}/documents.parquet").where("lang is null or doc_id < 200"))
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    found = collocations.collocations(docs.repartition(3), **options)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, **options)


def test_odd_rows(spark):
    rows = [("en", "Red apple pie. red Apple, pie\tred apple\x1fpie"), ("en", None), ("en", ""), ("en", " ,;: "), (None, "red apple pie"),
            ("en", "red apple pie " * 3000), ("und", "été à la plage\x0bété à la\r\nplage"), ("fr", "\x00 \x00 \x00 é \U0001f600 \x00 \x00"),
            *[("de", "eins zwei drei")] * 12, *[("de", "zwei drei eins")] * 12]
    docs = spark.createDataFrame([(1, t, g, 5, "x") for g, t in rows], SCHEMA)
    for options in ({"min_count": 1}, {"min_count": 2, "top": 2}, {}):
        found = collocations.collocations(docs, **options).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, **options)
    assert collocations.collocations(docs.where(F.lit(False))).collect() == []
