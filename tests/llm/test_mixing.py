import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from joinwave.llm import queries
from joinwave.llm.mixing import mix_sources, named_weights, plan_mix
from tests.helpers import to_multiset, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_plan(plan_rows, input_rows):
    doc_sizes = [
        (doc_id, source, len(re.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, text, source in input_rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan_rows) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        max_tie_size = max(
            size * count
            for (_, size), count in Counter(
                (r.doc_id, r.size) for r in source_rows
            ).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_tie_size / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_sources_meet_targets_without_python_udfs_or_hash_shuffle(spark, data_root):
    result = queries.source_mix(spark, str(data_root / "sf0.01"))
    assert_valid_plan(
        result.collect(),
        read_rows(data_root / "sf0.01", "documents", "doc_id", "text", "source"),
    )
    assert not re.search("Python|Arrow|hashpartitioning", physical_plan(result))


def test_handles_edge_case_rows_and_capped_sources(spark, as_if_large):
    sources = ["hot"] * 6 + ["Z", "é", None, "😀", "￿"]
    rows = [(i, generate_text(i, 1 + i % 40), sources[i % 11]) for i in range(200)]
    rows += [(300 + i, text, "tiny") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "no id", "hot"),
        (400, None, "wordless"),
        (401, "capped", "A"),
    ]
    docs = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    plan_rows = plan_mix(docs, queries.SOURCE_WEIGHTS).collect()
    assert_valid_plan(plan_rows, rows)

    mixed = mix_sources(docs.repartition(5), queries.SOURCE_WEIGHTS)
    assert mixed.columns == docs.columns
    expected = [(row.doc_id, "extra") for row in plan_rows for _ in range(row.copies)]
    assert to_multiset(mixed.select("doc_id", "size")) == to_multiset(expected)


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 5 = 0, 'spam', 'web') AS source", "id % 2 AS good"
    )
    mix_plan = plan_mix(
        docs,
        named_weights({"web": 1}),
        share=0.4,
        size=F.lit(10),
        priority=F.col("good"),
    )
    group_stats = (
        mix_plan.groupBy("source", "good")
        .agg(F.avg("chance"), F.avg("copies"))
        .collect()
    )
    assert {
        (source, priority): probability
        for source, priority, probability, _ in group_stats
    } == pytest.approx(
        {("web", 0): 0.375, ("web", 1): 0.625, ("spam", 0): 0, ("spam", 1): 0}
    )
    assert all(
        sample_rate == pytest.approx(probability, abs=0.015)
        for *_, probability, sample_rate in group_stats
    )
