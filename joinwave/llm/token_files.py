"""Store a tokenized corpus as binary files that support random access to individual tokens.

A corpus is a directory of token files plus a Parquet ``manifest`` that lists them in order. Tasks write to
unique random file names, and Spark commits the manifest last. Failed or duplicate task attempts therefore
only leave orphan files behind, and a directory without a manifest is incomplete.

File layout (little-endian): an 8-byte magic number; the document count and the non-null document ID count;
the non-null document IDs; each document's token offset plus a final end offset (counts, IDs and offsets are
all int64); and the token IDs as directly addressable codes (see ``dac``).
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from joinwave.llm import dac
from joinwave.llm.batches import (
    MIB,
    byte_view,
    split_at_offsets,
    counts_to_offsets,
    iter_slices,
)
from joinwave.llm.rows import join_results, valid_text
from joinwave.llm.word_cache import ID_TYPE, encode_by_words, find_word_boundaries
from joinwave.sources.files import HadoopPath
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch

_MAGIC = b"TOKDAC01"
_INT64_DTYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 1 << 20
_WORDS_PER_CALL = 128

# Takes an array of texts and yields their packed token IDs in chunks.
EncodeFn = Callable[[pa.Array], Iterator[pa.Array]]


class TokenFile:
    """An open token file, exposing ``doc_ids``, their token ``offsets`` and random access to ``tokens``."""

    def __init__(self, read: dac.ReadFn) -> None:
        if read(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("not a token file")
        num_docs, num_doc_ids = np.frombuffer(
            read(2 * _INT64_DTYPE.itemsize, len(_MAGIC)), _INT64_DTYPE
        ).tolist()
        start = len(_MAGIC) + 2 * _INT64_DTYPE.itemsize
        size = (num_doc_ids + num_docs + 1) * _INT64_DTYPE.itemsize
        ids, self.offsets = np.split(
            np.frombuffer(read(size, start), _INT64_DTYPE), [num_doc_ids]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(ids), pa.nulls(num_docs - num_doc_ids, pa.int64())]
        )
        self.tokens = dac.Reader(read, start + size)


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as source:
        yield TokenFile(source.read_at)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 8_000_000,
) -> None:
    """Tokenize each ``text`` without special tokens, append ``end_id``, and write in ascending ``doc_id`` order.

    ``corpus_dir`` must be shared by all executors, be on an Arrow-supported file system, and not already
    contain a corpus. Null or empty text produces only ``end_id``. Rows are not deduplicated; rows with the same
    ID are ordered by text hash, and null IDs sort last. Files roll over after the batch that reaches
    ``tokens_per_file``, so documents never span files. Other columns are ignored.
    """
    target = HadoopPath(docs.sparkSession, corpus_dir)
    if (target / "manifest").exists():
        raise FileExistsError(corpus_dir)
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoder = _make_encoder_factory(Path(tokenizer_file).read_text(encoding="utf-8"))
    write = partial(
        _write_partition,
        uri=target.uri(),
        encoder=encoder,
        end_id=end_id,
        limit=tokens_per_file,
    )
    schema = "part long, sequence long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"

    with scratch_scope(docs.sparkSession):
        files = write_scratch(sorted_df.mapInArrow(write, schema))
        # Compute global token offsets with two prefix sums: across partitions, then across each partition's files.
        totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        partitions = materialize(
            totals.withColumn(
                "start", F.sum("total").over(Window.orderBy("part")) - F.col("total")
            )
        )
        local_offset = F.sum("n_tokens").over(
            Window.partitionBy("part").orderBy("sequence")
        ) - F.col("n_tokens")
        manifest = join_results(
            files,
            F.col("part"),
            partitions,
            lambda part: {"start": part.start + local_offset},
        )
        manifest.drop("part", "sequence").write.parquet((target / "manifest").path)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each ``file`` with its document ID range, ``n_docs``, ``n_tokens`` and ``start`` (global token offset)."""
    return spark.read.parquet((HadoopPath(spark, corpus_dir) / "manifest").path)


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, corpus_dir)
        .select("file", "start")
        .repartitionByRange(num_partitions, "start")
    )
    read = partial(_read_files, uri=HadoopPath(spark, corpus_dir).uri())
    return files.mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _make_encoder_factory(tokenizer_json: str) -> Callable[[], EncodeFn]:
    """Return a per-task tokenizer loader. Lossless byte-level tokenizers encode each distinct word only once."""
    spec = json.loads(tokenizer_json)
    use_word_cache = _is_plain_byte_level(spec)
    token_bytes = None
    if use_word_cache:
        sizes = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in spec["added_tokens"]
        }
        token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def load_encoder() -> EncodeFn:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if use_word_cache:
            return partial(
                encode_by_words,
                encode_words=partial(_encode_words, tokenizer, token_bytes),
            )
        return lambda texts: (
            _encode_each(tokenizer, texts[chunk]) for chunk in iter_slices(texts, MIB)
        )

    return load_encoder


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether tokens reproduce the input byte for byte and never span a word boundary."""
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        spec["normalizer"] is None
        and expected_pre_tokenizer.items() <= (spec["pre_tokenizer"] or {}).items()
        and not any(
            map(
                spec["model"].get,
                ["unk_token", "end_of_word_suffix", "continuing_subword_prefix"],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    packed = [pa.array([], pa.large_binary())]
    for chunk in iter_slices(texts, MIB // 16):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        packed.append(
            split_at_offsets(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                counts_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(packed)


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Tokenize words separated by a word boundary as one string, then split the IDs per word by byte length."""
    data, offsets = byte_view(words)
    split_mask = ~find_word_boundaries(data)[offsets]
    split_mask[::_WORDS_PER_CALL] = True
    ids = byte_view(
        _encode_each(
            tokenizer,
            split_at_offsets(data, offsets[split_mask]).view(pa.large_string()),
        )
    )[0].view(ID_TYPE)
    return split_at_offsets(
        ids, np.searchsorted(counts_to_offsets(token_bytes[ids]), offsets)
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Callable[[], EncodeFn],
    end_id: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, corpus_dir = FileSystem.from_uri(uri)
    filesystem.create_dir(corpus_dir)
    partition_id = TaskContext.get().partitionId()
    for sequence, (doc_ids, counts, tokens) in enumerate(
        _iter_file_contents(batches, encoder(), end_id, limit)
    ):
        filename = f"tokens-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.dac"
        non_null_ids = doc_ids.drop_null().to_numpy()
        header = np.concatenate(
            [[len(doc_ids), len(non_null_ids)], non_null_ids, counts_to_offsets(counts)]
        ).astype(_INT64_DTYPE)
        with filesystem.open_output_stream(f"{corpus_dir}/{filename}") as sink:
            for section in (_MAGIC, header, *dac.encode(tokens)):
                sink.write(section)
        id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        sizes = {"n_docs": [len(doc_ids)], "n_tokens": [len(tokens)]}
        yield pa.record_batch(
            {
                "part": [partition_id],
                "sequence": [sequence],
                "file": [filename],
                **id_range,
                **sizes,
            }
        )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, end_id: int, limit: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document IDs, per-document token counts and tokens for each output file."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, counts, tokens = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(tokens)

    for batch in batches:
        row_offset = 0
        for packed in encode(batch["text"]):
            data, offsets = byte_view(packed)
            offsets //= ID_TYPE.itemsize
            tokens_with_eos = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
            buffer.append(
                (
                    batch["doc_id"].slice(row_offset, len(packed)),
                    np.diff(offsets) + 1,
                    tokens_with_eos,
                )
            )
            row_offset += len(packed)
            if sum(len(tokens) for _, _, tokens in buffer) >= limit:
                yield flush()
    if buffer:
        yield flush()


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_token_file(f"{uri}/{entry['file']}") as file:
            batch_starts = np.searchsorted(
                file.offsets, np.arange(0, len(file.tokens), _TOKENS_PER_BATCH)
            )
            batch_bounds = np.unique([*batch_starts, len(file.doc_ids)]).tolist()
            for start, stop in zip(batch_bounds, batch_bounds[1:]):
                offsets = file.offsets[start : stop + 1]
                tokens = file.tokens.between(int(offsets[0]), int(offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": split_at_offsets(
                            tokens, offsets - offsets[0]
                        ).cast(pa.binary()),
                    }
                )
