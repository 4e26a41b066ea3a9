import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from joinwave.llm import queries
from joinwave.llm.anchors import GRAM_BYTES, find_anchors
from joinwave.llm.fringes import flag_redundant_occurrences
from joinwave.llm.ranking import rank_duplicate_keys
from joinwave.llm.suffix_dedup import remove_repeated_substrings
from tests.helpers import settings, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    mutate_text,
    generate_text,
    read_rows,
    with_edge_case_ids,
)

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def deduplicate_brute_force(rows, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                is_removed[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    result = (
        remove_repeated_substrings(documents(spark, rows), length, **options)
        .select("doc_id", "removed", "kept")
        .collect()
    )
    actual = Counter(
        (doc_id, str(list(map(list, spans))), bytes(remaining))
        for doc_id, spans, remaining in result
    )
    assert actual == Counter(
        (doc_id, str(spans), remaining)
        for doc_id, _, spans, remaining in deduplicate_brute_force(rows, length)
    )


def test_job_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in deduplicate_brute_force(
            read_rows(data_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert_rows(queries.repeated_passages(spark, str(data_dir)), expected)


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "xyz" * 135,
        "é" * 201,
        f"start{' spam' * 700} end",
        generate_text("long", 15_000),
    ]
    for size in (399, 400, 401):
        passage = generate_text(size, 100)[:size]
        texts += [
            f"{generate_text(-size, 30)}<{passage}>",
            passage,
            f"[{passage}]{generate_text(size + 9, 30)}",
        ]
    repeated_text = generate_text("twice", 90)
    split_text = generate_text("halves", 100)
    texts += [
        f"{repeated_text}|{generate_text(1, 20)}|{repeated_text}",
        split_text,
        split_text[:300],
        split_text[300:],
        texts[19][32_500:33_200],
    ]
    assert_matches_brute_force(
        spark, with_edge_case_ids([*texts, generate_text("repeated row", 80)]), 400
    )


@pytest.mark.parametrize("group_rows", [3, 1000])
def test_handles_partial_overlaps_of_frequent_passage(spark, as_if_large, group_rows):
    rng = random.Random(group_rows)
    passage = generate_text("frequent", 60, "ab\0")
    texts = [mutate_text(passage, i, 3) for i in range(10)]
    for i in range(60):
        excerpt = passage[rng.randrange(200) :][: rng.randint(40, 90)]
        texts.append(
            generate_text(i, 3, "ab\0") + excerpt + generate_text(-i, 3, "ab\0")
        )
    assert_matches_brute_force(spark, list(enumerate(texts)), 64, group_rows=group_rows)


def test_handles_skew_from_duplicate_documents_and_shared_passage(spark):
    duplicate_text = generate_text("copied", 200)
    passage = generate_text("passage", 100)
    texts = [duplicate_text] * 30 + [
        f"{generate_text(i, 9)} {passage} {generate_text(-i, 9)}" for i in range(1, 31)
    ]
    texts += [mutate_text(duplicate_text, i, 2) for i in range(15)] + [
        generate_text(100 + i, 90) for i in range(15)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_flags_all_but_two_identical_occurrences_as_redundant(count):
    occurrences = pa.record_batch(
        {
            "core": [1, 1, 2],
            "slack": [1] * 3,
            "before": [b"a"] * 3,
            "after": [b"x", b"y", b"x"],
        }
    )
    flagged = flag_redundant_occurrences(
        occurrences.take(pa.array([0, 1, 2] * count, pa.int64()))
    ).to_pylist()
    non_redundant_counts = Counter(
        (row["core"], row["after"]) for row in flagged if not row["surplus"]
    )
    assert len(flagged) == 3 * count
    assert non_redundant_counts == Counter(
        [(1, b"x"), (1, b"y"), (2, b"x")] * min(count, 2)
    )


@pytest.mark.parametrize("length", [32, 50, 400])
def test_each_window_has_one_anchor_and_contains_its_core(length):
    text = (generate_text(0, 12_000) + "z" * 900 + generate_text(1, 50)).encode()
    offsets, first_window, last_window, phrase_counts, hops = find_anchors(text, length)
    active = np.flatnonzero(first_window <= last_window)
    assert (
        first_window[0] == 0
        and (first_window[active[1:]] == last_window[active[:-1]] + 1).all()
        and last_window[active[-1]] == len(text) - length
    )
    assert (phrase_counts[active] > 0).all() and (
        last_window[active] <= offsets[active]
    ).all()
    assert (
        offsets[hops[phrase_counts[active], active]] + GRAM_BYTES
        <= first_window[active] + length
    ).all()


def test_key_spanning_partitions_gets_one_rank(spark):
    keys = [50] * 150 + list(range(100)) + list(range(0, 100, 3))
    with settings(spark, SMALL_TASK_SETTINGS):
        ranks = dict(
            rank_duplicate_keys(
                table(spark, "number long, key long", enumerate(keys)), ["key"]
            ).collect()
        )
    assert set(ranks) == {
        row_id for row_id, key in enumerate(keys) if keys.count(key) > 1
    }
    pairs = sorted({(keys[row_id], rank) for row_id, rank in ranks.items()})
    assert all(
        key < next_key and rank < next_rank
        for (key, rank), (next_key, next_rank) in zip(pairs, pairs[1:])
    )


def test_length_threshold_counts_bytes_not_words(spark):
    # Both passages are synthetic: 60 words in 239 bytes, and 20 words in 419 bytes.
    short_text = " ".join(f"{n:03}" for n in range(60))
    long_text = " ".join(f"{n:x>20}" for n in range(20))
    texts = [f"<{short_text}>", f"[{short_text}]", f"<{long_text}>", f"[{long_text}]"]
    result = remove_repeated_substrings(
        documents(spark, list(enumerate(texts)))
    ).selectExpr("doc_id", "string(kept)")
    assert_rows(result, enumerate([*texts[:2], "<>", "[]"]))
