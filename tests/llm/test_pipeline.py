"""End-to-end tests for the corpus pipeline, with input rows that each filter should remove."""

import pyarrow.parquet as pq

import corpus_pipeline
from ratewright.session import stored
from tests.compare import collect_rows
from tests.llm.samples import (
    make_toxic_text,
    make_documents,
    make_low_quality_text,
    make_prose,
)
from tests.llm.test_packing import assert_packed

LONG = make_prose(1, 20_000)
CLEAN = [(1, LONG), (2, make_prose(2)), (None, make_prose(3))]
REMOVED = {
    "toxicity": [(10, make_toxic_text(10)), (None, make_toxic_text(11))],
    "quality": [
        (20, make_low_quality_text(20)),
        (21, make_low_quality_text(22)),
        (22, None),
        (None, ""),
        (23, "again and " * 30),
    ],
    "near_duplicates": [
        (30, f"{LONG} more"),
        (31, make_prose(2)),
        (2, make_prose(2)),
        (None, make_prose(3)),
    ],
}


def test_each_stage_removes_expected_rows_and_remaining_rows_are_packed(spark, corpus):
    pending_removals = dict(REMOVED)
    docs = make_documents(spark, sum(pending_removals.values(), CLEAN))
    input_dtypes = docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, corpus), name)
        del pending_removals[name]
        remaining = sorted(collect_rows(docs.select("doc_id", "text")), key=str)
        assert docs.dtypes == input_dtypes and remaining == sorted(
            sum(pending_removals.values(), CLEAN), key=str
        )
    assert_packed(pack(spark, docs, corpus).collect(), CLEAN, 4096)


def test_empty_input_produces_empty_output(spark, corpus, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{corpus}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
