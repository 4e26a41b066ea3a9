"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinwave.llm import language_id, mixing, pii, queries, simhash
from joinwave.sources.scratch import scratch_scope
from joinwave.sources.tables import FolderTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the labelled languages with probability above 0.5.

    Null texts and texts without letters are dropped. Unlabelled rows can pass the filter, but the
    result is empty if the input has no labels to train on.
    """
    return language_id.filter_by_language(
        docs, queries.train_language_model(docs), min_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, keeping all rows and leaving other text unchanged."""
    return pii.mask_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row zero to three times with its original id."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, share=1.0, max_copies=3)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its BPE token ids, plus digests of the ids and the decoded text."""
    return queries.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet and retaining only the last."""
    docs = FolderTables(spark, sf_dir)["documents"]
    with scratch_scope(spark) as persist_result:
        for _, stage in STAGES[:-1]:
            with scratch_scope(spark) as persist_stage:
                docs = persist_stage(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return persist_result(last_stage(spark, docs, sf_dir))
