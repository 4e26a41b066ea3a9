import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from joinwave.llm import queries
from joinwave.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from joinwave.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbb", b"a\0"]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie.of(PIECES)
    words = [b"a", b"ababa", b"bbbbab", b"ba"]
    weights = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(0).random((trie.size, 2))
    lattice = Lattice(trie, pa.array(words))
    likelihoods = np.array(
        [
            sum(
                probabilities[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(word)
            )
            for word in words
        ]
    )
    assert lattice.likelihoods(probabilities) == pytest.approx(likelihoods)

    counts = np.zeros(trie.size)
    for word, weight, likelihood in zip(words, weights, likelihoods[:, 0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                counts,
                piece_ids,
                weight * math.prod(probabilities[piece_ids, 0]) / likelihood,
            )
    assert lattice.expected_counts(probabilities[:, 0], weights) == pytest.approx(
        counts
    )


def test_held_out_accuracy(spark, data_root):
    labels = dict(read_rows(data_root / "sf0.01", "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.99
    )


def test_fit_predict_and_filter_handle_edge_case_rows(spark):
    alphabets = {"first": "abcdefg", "second": "efgäöüß"}
    training_rows = [
        (i, generate_text(i, 40, alphabets[lang]), lang)
        for lang in alphabets
        for i in range(9)
    ]
    training_rows += [
        (None, "abc", "first"),
        (50, None, "never"),
        (51, "123", "never"),
        (52, "xyz", None),
    ]
    model = fit_language_model(
        documents(spark, training_rows), PIECES, docs_per_language=4
    )
    assert model.languages == ["first", "second"]
    assert model.probabilities.sum(axis=0) == pytest.approx([1, 1])

    mixed_text = (
        generate_text(0, 5000, alphabets["first"])
        + " "
        + generate_text(0, 15_000, alphabets["second"]).replace(" ", "")
    )
    docs = documents(
        spark,
        [(None, text, "wrong") for text in [*EDGE_CASE_TEXTS, mixed_text, mixed_text]],
    )
    result = identify_language(docs, model).collect()
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in alphabets and 0.5 <= row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )
    assert [row.lang_pred for row in result if row.text == mixed_text] == ["second"] * 2

    filtered = filter_by_language(docs, model, ["second"], min_score=0.999)
    assert filtered.columns == docs.columns
    expected_texts = [
        row.text for row in result if row.lang_pred == "second" and row.score >= 0.999
    ]
    assert sorted((row.text, row.score) for row in filtered.collect()) == sorted(
        (text, "extra") for text in expected_texts
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some text")])
    assert (
        identify_language(docs, fit_language_model(docs, PIECES)).first().lang_pred
        == "und"
    )
