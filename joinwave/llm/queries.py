"""Predefined jobs over a directory containing the ``documents``, ``embeddings`` and ``pages`` tables.

Each job takes ``(spark, data_dir)``, applies one operator to a whole table and returns a compact report
with one row per input row. Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.errors import ConfigurationError
from joinwave.llm import (
    bpe,
    embedding_dedup,
    language_id,
    mixing,
    pii,
    simhash,
    suffix_dedup,
    token_files,
    url_filter,
)
from joinwave.sources.scratch import create_scratch_folder
from joinwave.sources.tables import FolderTables

SOURCE_WEIGHTS = mixing.cyclic_weights([5, 2, 1])

END_OF_DOCUMENT = 2

# PII kinds that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

# URL rules as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a corpus-sized mix with at most three copies of each."""
    mix_plan = mixing.plan_mix(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "chance"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edge count and connected component within its label, at cosine similarity >= 0.98."""
    components = embedding_dedup.embedding_components(
        FolderTables(spark, data_dir)["embeddings"], threshold=0.98
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated substrings of at least 400 bytes, and a digest of the rest."""
    return suffix_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir), length=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and report each document's position and checksum."""
    output_path = out_dir or create_scratch_folder(spark, "tokens").path
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_path, tokenizer_path, END_OF_DOCUMENT
    )
    stored_docs = token_files.read_token_files(spark, output_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its component at Hamming distance <= 2."""
    components = simhash.simhash_components(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = _read_documents(spark, data_dir)
    predictions = language_id.identify_language(
        docs, train_language_model(docs, tokenizer_dir)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for those in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matching rule and verdict for each page's URL. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    verdicts = url_filter.apply_url_rules(FolderTables(spark, data_dir)["pages"], rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    return tokenize(
        _read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_dir
    ).drop("token_ids")


def train_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> language_id.LanguageModel:
    """Train a language ID model on the documents' ``lang`` labels, holding out a fixed quarter for evaluation."""
    pieces = language_id.read_pieces(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return language_id.fit_language_model(docs.filter(~_is_held_out()), pieces)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add digests of the token ids and the decoded text."""
    codec = bpe.BpeCodec.from_file(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode_documents(docs, codec, decode=True)
        .withColumns(digests)
        .drop("decoded")
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTables(spark, data_dir)["documents"]


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
