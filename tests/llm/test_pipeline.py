"""The whole pipeline on the smallest tables, every stage against what it promises."""

from __future__ import annotations

import zlib

import corpus_pipeline
from meteoflow.llm import packing
from meteoflow.llm.common import kept, table


def test_stages_keep_the_columns_and_end_in_training_sequences(spark, small_dir):
    docs = first = table(spark, small_dir, "documents").cache()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept(stage(spark, docs, small_dir), name.replace(" ", "-"))
        assert docs.dtypes == first.dtypes
        assert docs.select("doc_id").exceptAll(first.select("doc_id")).isEmpty()
        sizes.append(docs.count())
    good, lines, single, clean = sizes[1:]
    assert sizes[0] > good == lines > single >= clean > 0

    packed = kept(corpus_pipeline.packed(spark, docs, small_dir), "packed").cache()
    assert packed.select("doc_id").distinct().count() == clean
    for r in packed.limit(50).collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    whole = packing.sequences(packed).collect()
    assert len(whole) == packed.select("sequence_id").distinct().count()
    assert all(len(s.ids) & len(s.ids) - 1 == 0 for s in whole)
