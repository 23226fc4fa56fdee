"""Line templates against every possible choice of equal fields; the lines are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from meteoflow.llm import templates


def in_templates(rows, min_docs, leading=3, alike=0.7):
    """Lines that belong to a template of enough documents, a template being words at the same places."""
    docs, own = defaultdict(set), defaultdict(list)
    for doc_id, text in rows:
        for line in text.split("\n"):
            words = line.split()
            leaf = len(words), *("#" if any(c.isdigit() for c in w) else w for w in words[:leading])
            for size in range(1, len(words) + 1):
                for at in combinations(range(len(words)), size) if size / len(words) >= alike else []:
                    template = (*leaf, *((j, words[j]) for j in at))
                    docs[template].add(doc_id)
                    own[line].append(template)
    return {line for line, found in own.items() if any(len(docs[t]) >= min_docs for t in found)}


def test_lines_go_if_a_template_is_shared(spark):
    random = np.random.default_rng(4)
    kinds = [["see", "you"], ["next", "12", "7"], ["week", "month", "2021"], ["dear", "all", "x9"], ["bye", "now"]]
    rows = [(i, "\n".join(" ".join(random.choice(k) for k in kinds[: int(random.integers(1, 6))]) for _ in range(2))) for i in range(150)]
    for min_docs in (3, 8):
        shared = in_templates(rows, min_docs)
        found = {r.doc_id: r.text.split("\n") for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs).collect()}
        assert 1 < len(shared) < len({x for _, t in rows for x in t.split("\n")})
        kept = defaultdict(list)
        for doc_id, text in rows:
            for line in text.split("\n"):
                assert line in found[doc_id] or line in shared
                if line in found[doc_id]:
                    kept[line].append(doc_id)
        for line in shared:  # only the first document may keep a shared line
            assert set(kept[line]) <= {min(i for i, t in rows if line in t.split("\n"))}


def test_rows_of_numbers_stay_and_equal_ones_go(spark):
    rows = [(i, f"{i * 7} {i * 31 % 17} {i * 13}\n2020 2021 2022\nTotal {i} of 14 on this page") for i in range(14)]
    docs = spark.createDataFrame([(*r, "x", 5, 1) for r in rows], "doc_id long, text string, lines string, _id int, n_dropped int")
    found = templates.drop_recurring_lines(docs)
    assert found.columns == ["doc_id", "text", "lines", "_id", "n_dropped"]
    found = {r.doc_id: r.text.split("\n") for r in found.collect()}
    assert all(text[0] == rows[i][1].split("\n")[0] for i, text in found.items())
    assert len(found[0]) == 3 and all(len(found[i]) == 1 for i in range(1, 14))
