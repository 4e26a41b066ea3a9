"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to each subword piece. A text's likelihood is the sum over all its
segmentations, computed with the forward algorithm, and the probabilities are fitted by expectation
maximisation (EM) over the same sums (Kudo, "Subword Regularization", 2018). The vocabulary is never changed.

Pieces never cross word boundaries, so a text's likelihood is the product of its word likelihoods, and
each distinct word in a batch is scored once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.errors import ConfigurationError
from joinwave.llm.batches import (
    MIB,
    split_at_offsets,
    dictionary_encode,
    map_slices,
    concat_ranges,
    segment_sums,
    iter_slices,
)
from joinwave.llm.lattice import Lattice, PieceTrie
from joinwave.llm.rows import temp_column_name, text_bytes, with_derived_columns
from joinwave.llm.words import split_words
from joinwave.sources.scratch import scratch_scope, write_scratch

UNDETERMINED = "und"

# Limits the size of the model, which holds one value per piece and language and is sent to every task.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01

# Longer words are scored in chunks of this many bytes. Combined with smoothing, this keeps their
# probabilities from underflowing a double.
MAX_UNIT_BYTES = 40

# Maximum size of one lattice, measured as words times languages.
_LATTICE_SIZE = 1 << 16


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``probabilities`` has shape (pieces, languages) and ``priors`` (languages,)."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages)."""
        units, text_offsets = _split_units(texts)
        encoded = dictionary_encode(units)
        scores = np.empty((len(self.languages), len(encoded.dictionary)))
        batch_size = _LATTICE_SIZE // len(self.languages)
        for start in range(0, scores.shape[1], batch_size):
            lattice = Lattice(self.trie, encoded.dictionary[start : start + batch_size])
            scores[:, start : start + batch_size] = np.log(
                lattice.likelihoods(self.probabilities)
            ).T
        unit_ids = encoded.indices.to_numpy().astype(np.intp)
        return np.stack(
            [
                segment_sums(unit_scores.take(unit_ids), text_offsets)
                for unit_scores in scores
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable ``language`` of each text, with its posterior probability as ``score``."""
        scores = self.log_likelihoods(texts) + np.log(self.priors)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(posterior)], ["language", "score"]
        )


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a ``.tiktoken`` file, where each line holds a Base64-encoded piece and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def fit_language_model(
    labelled_docs: DataFrame,
    pieces: Sequence[bytes],
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Piece probabilities are fitted on the full texts of at most ``docs_per_language`` ids per language,
    sampled by a hash of ``doc_id``. Priors are computed from the row counts before sampling.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    docs = valid_docs.select(
        F.col("lang").cast("string"),
        sample_key.alias("draw"),
        text_bytes().alias("text"),
    )
    trie = PieceTrie.of(pieces)

    with scratch_scope(labelled_docs.sparkSession):
        sample_keys = write_scratch(docs.drop("text"))
        doc_counts = dict(
            sorted(sample_keys.groupBy("lang").count().head(MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ConfigurationError(
                f"cannot learn more than {MAX_LANGUAGES} languages"
            )
        probabilities = np.full((trie.size, len(doc_counts)), 1 / trie.size)
        if doc_counts:
            sample = _sample_per_language(
                docs, sample_keys, doc_counts, docs_per_language
            )
            partial_counts = sample.mapInArrow(
                _count_units, "language int, unit binary, count long"
            )
            unit_counts = write_scratch(
                partial_counts.groupBy("language", "unit").agg(
                    F.sum("count").alias("count")
                )
            )
            for _ in range(iterations):
                probabilities = _reestimate(unit_counts, trie, probabilities)
    return LanguageModel(
        trie,
        list(doc_counts),
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values())),
        probabilities,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(
            model.predict, texts, 32 * MIB // max(4, len(model.languages))
        )

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and score each text twice.
    prediction = predict.asNondeterministic()(text_bytes())
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {
            "lang_pred": F.when(_has_letter(), result.language).otherwise(UNDETERMINED),
            "score": F.when(_has_letter(), result.score).otherwise(0.0),
        },
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the original rows classified as one of ``languages`` (default: all fitted) with at least ``min_score``."""
    row_col = temp_column_name()
    predictions = identify_language(
        docs.select("text", F.struct("*").alias(row_col)), model
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select(f"{row_col}.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(
    docs: DataFrame, sample_keys: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Select texts with the ``limit`` lowest sample keys per language, aggregating only about twice that many keys."""
    language_id = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    candidates = sample_keys.filter(
        F.col("draw") * F.lit(list(doc_counts.values()))[language_id] <= 2 * limit + 20
    )
    cutoff_expr = F.array_max(F.slice(F.sort_array(F.collect_set("draw")), 1, limit))
    cutoffs = dict(candidates.groupBy("lang").agg(cutoff_expr).collect())
    sample = docs.filter(
        F.col("draw")
        <= F.get(F.lit([cutoffs.get(lang, 1.0) for lang in doc_counts]), language_id)
    )
    return sample.select(language_id.alias("language"), "text")


def _split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into space-prefixed words, chunking long ones. Return these units and per-text offsets."""
    data, word_starts, text_offsets = split_words(texts)
    long_words = np.flatnonzero(np.diff(word_starts) > MAX_UNIT_BYTES)
    num_splits = (
        word_starts[long_words + 1] - word_starts[long_words] - 1
    ) // MAX_UNIT_BYTES
    word_indices = np.repeat(long_words, num_splits)
    unit_offsets = np.insert(
        word_starts,
        word_indices + 1,
        word_starts[word_indices]
        + MAX_UNIT_BYTES * concat_ranges(np.ones_like(num_splits), num_splits),
    )
    return split_at_offsets(data, unit_offsets), np.searchsorted(
        unit_offsets, word_starts[text_offsets]
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    language_ids = batch["language"].to_numpy()
    for language_id in np.unique(language_ids):
        yield language_id, batch.filter(language_ids == language_id)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id, rows in _group_by_language(batch):
            for row_slice in iter_slices(rows["text"], 8 * MIB):
                units, counts = (
                    _split_units(rows["text"][row_slice])[0].value_counts().flatten()
                )
                columns = (
                    np.full(len(units), language_id),
                    units.cast(pa.binary()),
                    counts,
                )
                yield pa.record_batch(list(columns), ["language", "unit", "count"])


def _reestimate(
    unit_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per piece and language to the driver."""
    e_step = partial(_expected_counts, trie=trie, probabilities=probabilities)
    partial_counts = unit_counts.mapInArrow(
        e_step, "piece long, language int, count double"
    )
    piece_ids, language_ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("piece", "language").sum("count").toArrow()
    )
    counts = np.zeros_like(probabilities)
    counts[piece_ids, language_ids] = totals
    return (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / trie.size


def _expected_counts(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(probabilities)
    for batch in batches:
        for language_id, rows in _group_by_language(batch):
            piece_probs = np.ascontiguousarray(probabilities[:, language_id])
            counts[:, language_id] += Lattice(trie, rows["unit"]).expected_counts(
                piece_probs, rows["count"].to_numpy()
            )
    piece_ids, language_ids = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece_ids,
            "language": language_ids.astype(np.int32),
            "count": counts[piece_ids, language_ids],
        }
    )
