import os

import pytest

from rxcost.llm.common import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_shrink_to_packed_sequences(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    rows, left = docs, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, small_dir)
        assert rows.schema.names == docs.schema.names
        assert rows.count() <= left
        left = rows.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_odd_tables(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    if not os.path.exists(folder):
        pytest.skip("no odd tables here")
    assert corpus_pipeline.run(spark, folder).count() > 0
