"""The corpus operators against plain computations on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from meteoflow.llm import licences, packing, passages, phrases, quality, simhash, templates, tokenfiles, tokens, topk, toxicity
from meteoflow.session import fresh_work_dir

DOCS = "doc_id long, text string, lang string, fp string, start int, row int"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, repeated words, a very long text and none at all."""
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ñu,", "A.B"]
    new = lambda n: [str(w) for w in draw.choice(vocabulary, n)]
    base, passage = new(300), new(70)
    near = [w if i % 97 else "other" for i, w in enumerate(base)]
    texts = [" ".join(x) for x in (base, near, base, new(20) + passage + new(30), new(5) + passage, new(49), new(50), new(9000), ["a"] * 200, ["a"] * 120)]
    return [*texts, None, "", " \n\t ", "one", "Boiler plate 12 here\nown words", "Boiler plate 7 here\nmore words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "x", 1, 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "en", None, None, None), rows[0]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_simhash_matches_brute_force(docs, none):
    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        k = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + k]), 42) for i in range(len(words) - k + 1)] if k else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i: plain(t) for i, t in enumerate(made_up_texts())}
    group = {i: i for i in want}
    for _ in want:
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {i: (f"{want[i]:016x}", group[i]) for i in want}
    assert simhash.near_duplicates(none).count() == 0
    stay = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert stay == {None, *group.values()}


def test_tiles_find_every_component():
    draw = np.random.default_rng(5)
    seeds = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    fps = np.unique(np.concatenate([seeds ^ (np.uint64(1) << np.uint64(b)) for b in range(0, 60, 7)]))
    a, b = simhash.tile_links(fps, None, 4)
    assert len(a) == len(fps) - 60
    assert simhash.tile_links(fps[:3], fps[3:3], 4)[0].size == 0


def test_contamination_matches_brute_force(spark, docs, none):
    texts = made_up_texts()
    items = {"b": " ".join(texts[3].split()[25:45]), "a": "ONE", "c": None, "d": "  ", "e": " ".join(texts[0].split()[:12]), None: texts[7][:200]}
    bench = spark.createDataFrame([*items.items()], "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = by_id(phrases.contamination(docs, bench))
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, t in items.items():
            w = words(t)
            n = min(13, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at: at + n] == w[k: k + n]:
                        hit |= set(range(at, at + n))
                        ids.add(item)
        ids.discard(None)
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert found[i][1:] == (len(own), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(own))
    assert phrases.contamination(none, bench).count() == 0
    assert not phrases.contamination(docs, bench.limit(0)).where("contaminated").count()


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "x the quick and very brown fox y"), (2, "brown quick the fox")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "the quick brown fox")], "item_id string, text string")
    index = phrases.build_index(docs)
    assert phrases.search(index, items, 4).count() == 0
    assert phrases.search(index, items, 4, slop=1).count() == 0
    assert [r[2:] for r in phrases.search(index, items, 4, slop=2).collect()] == [("i", 1, 7)]


@pytest.mark.parametrize("often", [1000, 1])
def test_repeated_passages_match_brute_force(docs, none, often, monkeypatch):
    monkeypatch.setattr(passages, "OFTEN", often)
    first, found = {}, by_id(passages.drop_repeated(docs))
    for i, text in enumerate(made_up_texts()):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k: k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i][1:] == (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest(), left)
    assert passages.drop_repeated(none).count() == 0


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    # Made-up words; the second row of document 1 holds no passage of document 0.
    text = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(0, text(0, 80)), (1, text(10, 75) + " end"), (1, text(500, 900)), (1, text(500, 560)), (2, text(520, 600)), (2, "short")]
    found = passages.drop_repeated(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found.collect()) == [(0, 80, 0), (1, 60, 0), (1, 66, 65), (1, 400, 0), (2, 1, 0), (2, 80, 80)]


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(0, 0.3, 8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 330)]
    odd = [(400, None), (500, [float("nan")] * 8), (600, [None] + [0.1] * 7), (700, [1.0, 2.0]), (None, [0.1] * 8)]
    found = topk.top_k(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    whole, want = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows}, []
    for q in (0, 100, 200, 300):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    assert topk.products(np.array([[3e18, 3e18]]), np.array([[4.0, 4.0]])).tolist() == [[2**63 - 1]]


def plain_ids(tokenizer, text) -> np.ndarray:
    return np.array([*tokens.encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_token_files_round_trip(spark, docs, none):
    tokenizer = tokens.tokenizer(spark, "word_bpe_49k.json")
    files = tokenfiles.write(docs, fresh_work_dir(spark, "files"), tokenizer, length=64)
    found, stream, at = tokenfiles.read_documents(files).orderBy("start").collect(), [], 0
    texts = dict(enumerate(made_up_texts())) | {None: "no id"}
    assert [r.doc_id for r in found] == [None, 0, *range(len(texts) - 1)]
    for r in found:
        ids = plain_ids(tokenizer, texts[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        stream.append(ids)
        at += len(ids)
    first = files.orderBy("part").first()
    ids, mask = tokenfiles.read_sequence(first.ids, 0)
    assert len(ids) == 64 and (ids[mask] == np.concatenate(stream)[: mask.sum()]).all()
    assert tokenfiles.read_documents(tokenfiles.write(none, fresh_work_dir(spark, "files"), tokenizer)).count() == 0


def test_packing(spark, docs, none):
    tokenizer = tokens.tokenizer(spark, "byte_bpe_50k.json")
    packed = packing.pack_documents(docs, tokenizer, window=128, keep_ids=True)
    texts, sequences, seen = dict(enumerate(made_up_texts())) | {None: "no id"}, {}, 0
    for r in packed.collect():
        ids = plain_ids(tokenizer, texts[r.doc_id])
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen += r.length
    assert seen == sum(len(plain_ids(tokenizer, t)) for t in [*texts.values(), texts[0]])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 128
    assert {len(r.ids) for r in packing.sequences(packed, 128).collect()} <= {1, 2, 4, 8, 16, 32, 64, 128}
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_encoder_is_exact(spark):
    texts = ["a  b", " x \n\n y", "é, b.c 's I'm", "a <|endoftext|> b", "\x1c a　b  ", *filter(None, made_up_texts())]
    draw, signs = np.random.default_rng(8), [*"aZéßñÿ×÷DŽﬁ 日а'.,!?|*#$%&-(“”¿0 7\n\t\r\x00\x85\u00a0\u2003\u2028\u3000\u0301😀", *" " * 12, " the", "'s", " It"]
    texts += ["".join(draw.choice(signs, n)) for n in draw.integers(0, 60, 3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.Encoder(tokens.tokenizer(spark, name).value)
        assert [x.tolist() for x in encoder(texts)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_recurring_lines(docs, none):
    found = by_id(templates.drop_recurring_lines(docs, min_docs=2))
    assert found[14].text == made_up_texts()[14] and found[15].text == "more words" and found[15].n_dropped == 1
    assert found[10].text is None and found[11].text == "" and found[None].text == "no id"
    assert templates.drop_recurring_lines(docs, min_docs=50).where("n_dropped > 0").count() == 0
    assert templates.drop_recurring_lines(none).count() == 0


def letters(i: int) -> str:
    """A word without digits for every number."""
    return "own" + "".join(chr(97 + int(c)) for c in str(i))


def test_every_template_of_a_leaf_is_found(spark):
    # Made-up lines: a fixed ending, one with names that occur once each, and a sentence with a variable word.
    lines = ["Thanks for reading, see you next week"] * 20
    lines += [f"Thanks for reading, yours truly {letters(i)} {letters(i + 500)}" for i in range(20)]
    lines += [f"Open from nine to {letters(i)} at our shop" for i in range(12)]
    lines += ["Thanks for reading, but nothing like it"]
    rows = [(i, f"{letters(i)}\n{line}") for i, line in enumerate(lines)]
    found = by_id(templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i for i, r in found.items() if not r.n_dropped} == {0, 20, 40, 52}
    assert all(r.text == letters(i) for i, r in found.items() if r.n_dropped)


def test_a_document_counts_once_for_a_template(spark):
    # Made-up lists: one document has most of the lines, and rows that share a doc_id are one document.
    shop = lambda i: f"Our partner shop in {letters(i)} opens daily"
    rows = [(1, "\n".join(map(shop, range(12)))), (2, shop(3)), *[(3, shop(4))] * 12, (None, shop(5))]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    assert templates.drop_recurring_lines(few, min_docs=5).where("n_dropped > 0").count() == 0
    assert {r.doc_id for r in templates.drop_recurring_lines(few, min_docs=4).where("n_dropped > 0").collect()} == {2, 3}


def test_licences(docs, none):
    read = lambda text: licences.licences(licences.sentence_ids(text))
    assert read("intro\nThis work is licensed under the GNU General Public License, version 3.\nmore") == ["GPL-3.0-only"]
    assert read("Licensed under CC BY-NC 4.0. All rights reserved.") == ["CC-BY-NC-4.0", "all-rights-reserved"]
    assert read("// Permission is hereby granted, free of charge, to any person obtaining a copy\n// of this software, to deal.") == []
    assert read("a licence to drive") == []
    assert licences.scan(docs).where("size(licences) > 0").count() == 0 == licences.scan(none).count()


@pytest.mark.parametrize(("notice", "name"), [
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed, write to us.", "MPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Released under the BSD license", "BSD"),
    ("This software is released under the 3-clause BSD license.", "BSD-3-Clause"),
    ("Licensed under the GPL v3", "GPL-3.0-only"),
    ("Licensed under the GNU Lesser General Public License v2 or later.", "LGPL-2.0-or-later"),
    ("CC0 1.0 Universal", "CC0-1.0"),
    ("MIT licensed", "MIT"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("Creative Commons Attribution 4.0 International", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("Available under the Apache 2.0 license.", "Apache-2.0"),
])
def test_common_notices(notice, name):
    for text in (notice, f"Some words first.\n\n{notice}\n\nAnd some after"):
        assert licences.HINTS.search(text) and licences.licences(licences.sentence_ids(text)) == [name]


@pytest.mark.parametrize("text", ["The driver lost his license.", "License plate 2", "Creative commons are shared fields.", "He licensed it to a friend"])
def test_words_about_licences_are_no_notice(text):
    assert licences.licences(licences.sentence_ids(text)) == []


def test_licence_words_broken_over_lines(spark):
    texts = ["This work is released into the public\ndomain.", "All  rights reserved.", "# This work is placed in the public\n# domain."]
    found = by_id(licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].licences for i in range(3)] == [["public-domain"], ["all-rights-reserved"], ["public-domain"]]


@pytest.mark.parametrize("width", [30, 64, 72, 80, 10_000])
@pytest.mark.parametrize("mark", ["", "# ", " * "])
@pytest.mark.parametrize("owner", ["", "Copyright 2020 Some Owner\n"])
def test_full_apache_notice_in_any_wrapping(width, mark, owner):
    notice = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
              "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
    text = "\n".join(mark + line for line in (owner + textwrap.fill(notice, width)).split("\n"))
    assert licences.licences(licences.sentence_ids(text)) == ["Apache-2.0"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every third shouts, every fifth holds an invented insult."""
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("aeinrst"), n)) for n in draw.integers(2, 9, 300)]
    rows, labels = [], []
    for i in range(600):
        text = [str(w) for w in draw.choice(words, 60)]
        if i % 5 == 0:
            text[7] = str(draw.choice(["glomph", "glo-mph", "gloxmph", "zubwick"]))
        text = " ".join(text)
        rows.append((i, text.upper() + "!!" if i % 3 == 0 else text))
        labels.append((i, int(i % 3 > 0), int(i % 5 == 0)))
    rows += [(1000, None), (1001, ""), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("scores", "label"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(labelled, scores, label):
    docs, labels = labelled
    found = scores(docs, labels)
    assert found.count() == 603 and found.where("score is null or score not between 0 and 1").count() == 0
    if label == "quality":  # the filter keeps what the scores accept, and a column of any name
        good = quality.drop_low_quality(docs.withColumn("_score", F.lit("x")), labels)
        assert good.columns == ["doc_id", "text", "_score"] and good.where("_score = 'x'").count() == found.where("predicted = 1").count()
    right = found.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.97
    assert scores(docs, labels.limit(0)).count() == 603
    assert scores(docs.limit(0), labels).count() == 0
