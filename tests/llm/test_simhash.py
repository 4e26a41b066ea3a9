import random

import numpy as np
import pytest
import xxhash

from joinwave.llm import queries
from joinwave.llm.rows import NODE_TYPE
from joinwave.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_pivot_candidates,
    simhash_components,
)
from tests.helpers import to_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    mutate_text,
    generate_text,
    read_rows,
    label_components,
    with_edge_case_ids,
)


def compute_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def cluster_brute_force(rows):
    ids = [row[0] for row in rows]
    fingerprints = [compute_simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            label_components(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
            ),
        )
    )


def test_job_matches_brute_force(spark, data_root):
    expected = cluster_brute_force(
        read_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    result = queries.simhash_duplicates(spark, str(data_root / "sf0.01"))
    assert_rows(
        result,
        [
            (doc_id, f"{simhash:016x}", component)
            for doc_id, simhash, component in expected
        ],
    )


def test_handles_edge_cases_and_keeps_one_row_per_component(spark, any_size):
    original = generate_text("original", 900)
    duplicates = [
        original.upper(),
        *[original] * 20,
        *(mutate_text(original, i, 1 + i % 3) for i in range(20)),
    ]
    duplicate_pairs = [generate_text(i // 2, 9) for i in range(80)]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text("long", 70_000),
            "x " * 70_000,
            *duplicates,
            *duplicate_pairs,
        ]
    )
    docs = documents(spark, rows)
    expected = cluster_brute_force(rows)
    expected_signed = [
        (doc_id, simhash - (simhash >> 63 << 64), component)
        for doc_id, simhash, component in expected
    ]
    assert_rows(simhash_components(docs), expected_signed)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        representatives
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_partitioned_similarity_join_preserves_connected_components(
    spark, max_distance
):
    rng, fingerprints = random.Random(max_distance), set()
    for cluster_size in [150, *[2] * 300]:
        centre = rng.getrandbits(63)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 2)))
            for _ in range(cluster_size)
        }
    fingerprints, ids = list(fingerprints), list(range(len(fingerprints)))
    df = table(
        spark,
        f"node {NODE_TYPE}, fingerprint long",
        [((i, 0), fingerprints[i]) for i in ids],
    )
    edges = to_multiset(
        link_fingerprints(df, max_distance, cell_rows=24).select("node.id", "root.id")
    )
    components = label_components(ids, lambda i, j: (i, j) in edges or (j, i) in edges)
    assert components == label_components(
        ids,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )


def test_pivot_filter_keeps_close_pairs_and_prunes_distant_pairs():
    rng = np.random.default_rng(0)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 12, (300, 5), np.uint64), axis=1
    )
    fingerprints = np.concatenate([rng.integers(0, 2**64, 201, np.uint64), flip_masks])
    is_candidate = np.zeros((501, 501), bool)
    is_candidate[find_pivot_candidates(fingerprints, fingerprints, 2)] = True
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert is_candidate[distances <= 2].all() and not is_candidate[distances > 4].any()
