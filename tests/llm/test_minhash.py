import pytest

from joinwave.llm.minhash import (
    MinHash,
    estimate_jaccard,
    cluster_near_duplicates,
    signature_to_hex,
)
from tests.helpers import table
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


def shingles(text) -> set:
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def cluster_brute_force(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    return zip(
        ids,
        label_components(
            ids, lambda i, j: jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
        ),
    )


def test_minhash_estimates_jaccard_similarity(spark):
    text = generate_text(0, 3000)
    pairs = [
        (text, mutate_text(text, num_edits, num_edits))
        for num_edits in (0, 20, 100, 300, 3000)
    ]
    pairs += [
        (text, text.upper().replace(" ", "\n ")),
        (None, ""),
        ("", "word"),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    signatures = table(spark, "a string, b string", pairs).withColumns(
        {f"of_{c}": MinHash().signature(c) for c in "ab"}
    )
    similarities = signatures.select(
        "a", "b", "of_a", signature_to_hex("of_a"), estimate_jaccard("of_a", "of_b")
    )
    for a, b, signature, signature_hex, estimate in similarities.collect():
        exact = jaccard(shingles(a), shingles(b))
        assert estimate == (
            exact if exact in (0, 1) else pytest.approx(exact, abs=0.13)
        )
        assert signature_hex == "".join(f"{value % 2**32:08x}" for value in signature)


def test_document_clusters_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = cluster_near_duplicates(
        spark.read.parquet(str(data_dir / "documents.parquet"))
    )
    assert_rows(
        result, cluster_brute_force(read_rows(data_dir, "documents", "doc_id", "text"))
    )


def test_clusters_transitive_matches_borderline_duplicates_and_edge_cases(
    spark, as_if_large
):
    chain = [generate_text("chain", 300)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], step, 5))
    original = generate_text("original", 200)
    duplicates = [
        *[original] * 15,
        *(mutate_text(original, i, 1 + i % 7) for i in range(40)),
    ]
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, generate_text("long", 60_000), *chain, *duplicates]
    )
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), block_bytes=40_000),
        cluster_brute_force(rows),
    )
