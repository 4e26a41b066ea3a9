import inspect
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from joinwave.llm import queries
from joinwave.sources.scratch import create_scratch_folder, scratch_scope, write_scratch
from tests.helpers import to_multiset
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    and not job.__name__.startswith("_")
]


def test_each_stage_applies_its_transformation(spark, data_root, tmp_path):
    source_table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    rows = source_table.to_pylist()
    # Add a unique document with a synthetic email address, then duplicate texts, duplicate rows and nulls.
    pii_row = {
        **rows[0],
        "doc_id": 1000,
        "text": " ".join(rows[0]["text"].split()[::-1]) + " ann@example.org",
    }
    rows += [
        pii_row,
        {**rows[1], "doc_id": 1001},
        rows[2],
        {"doc_id": None, "text": rows[3]["text"]},
    ]
    rows += [
        {"doc_id": 2000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_table = pa.Table.from_pylist(rows, source_table.schema)
    for name in CONFLICTING_COLUMNS:
        input_table = input_table.append_column(
            name, pa.repeat("extra", len(input_table))
        )
    pq.write_table(input_table, tmp_path / "documents.parquet")

    results = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(write_scratch(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduplicated, masked, mixed, encoded = (
        Counter(r.doc_id for r in df.collect()) for df in results
    )

    ids_without_letters = {
        row["doc_id"] for row in rows if not any(map(str.isalpha, row["text"] or ""))
    }
    assert ids_without_letters <= set(raw - filtered)
    assert min(set(raw - filtered) - ids_without_letters, default=2000) >= 2000
    assert set(deduplicated.values()) == {1} and {1001, None} <= set(filtered) - set(
        deduplicated
    )
    assert masked == deduplicated and results[3].filter(
        "doc_id = 1000"
    ).first().text.endswith(" <EMAIL>")
    assert set(mixed) < set(masked) and 1 < max(mixed.values()) <= 3
    assert encoded == mixed

    with scratch_scope(spark):
        assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(
            results[-1]
        )
        assert len(create_scratch_folder(spark, "probe").parent.children()) == 1


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, data_root, tmp_path, job):
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []
