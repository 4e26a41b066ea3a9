"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task deduplicates the words in its partition, one bounded slice at a time, and applies merges to them
in bulk using a ``PairIndex``. The library is used only to normalise and pre-tokenize non-Latin words,
where the result depends on its Unicode tables. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from joinwave.llm.batches import (
    MIB,
    byte_view,
    split_at_offsets,
    derive_columns,
    dictionary_encode,
    counts_to_offsets,
    iter_slices,
)
from joinwave.llm.pair_index import Merges, PairIndex
from joinwave.llm.rows import valid_text
from joinwave.llm.word_cache import ID_TYPE, encode_by_words

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)

# Split patterns for byte-level tokenizers that keep whitespace and for those that drop it.
_KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Supported normalisation steps. None of them crosses a word boundary.
_LOWERCASE = {"type": "Lowercase"}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]

# Printable Latin characters, which are stable across Unicode versions and only affected by lowercasing.
_LATIN_WORD_PATTERN = r"^ ?[\x{21}-\x{7E}\x{A1}-\x{24F}]+$"

# This byte never occurs in UTF-8, so it can mark a pre-token as the decimal id of an added token.
_ADDED_TOKEN_MARKER = b"\xff"


class BpeCodec:
    """BPE encoder and decoder built from a ``tokenizers`` JSON definition. Truncation and padding are ignored."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        self._pattern = regex.compile(
            _get_split_pattern(
                _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        _require_supported(spec, normalizers)
        self._lowercase = _LOWERCASE in normalizers
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = (
            f"({'|'.join(map(re.escape, longest_first))})"
            if self._added
            else r"([^\s\S])"
        )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = Merges.of(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_UNICODE_TO_BYTE]), key=_token_to_bytes
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        # Without a decoder, the library joins the raw token strings with spaces.
        self._separator, to_bytes = (
            (b" ", str.encode) if spec["decoder"] is None else (b"", _token_to_bytes)
        )
        tokens_by_id = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        tokens_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._tokens = pa.array(
            [tokens_by_id[token_id] for token_id in range(len(tokens_by_id))],
            pa.binary(),
        )

    @classmethod
    def from_file(cls, path: str) -> BpeCodec:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids of the texts in batches. No special tokens are added."""
        return encode_by_words(texts, self._encode_words, slice_bytes=12 * MIB)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text, including special tokens."""
        data, offsets = byte_view(packed_ids)
        tokens = pa.ListArray.from_arrays(
            offsets // ID_TYPE.itemsize, self._tokens.take(data.view(ID_TYPE))
        )
        joined = pc.binary_join(tokens, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_token_chunks = [
            self._split(words[chunk]) for chunk in iter_slices(words, MIB // 4)
        ]
        pre_tokens_by_word = pa.chunked_array(
            pre_token_chunks, pa.list_(pa.binary())
        ).combine_chunks()
        pre_tokens = dictionary_encode(pre_tokens_by_word.flatten())
        data, offsets = byte_view(
            self._merge(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return split_at_offsets(
            data,
            offsets[counts_to_offsets(pre_tokens_by_word.value_lengths().to_numpy())],
        )

    def _split(self, words: pa.Array) -> pa.Array:
        """Split each word into pre-tokens, as bytes. Merges never cross pre-token boundaries."""
        has_added_token = pc.match_substring_regex(words, self._added_pattern)
        latin_mask = pc.and_not(
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN), has_added_token
        )
        find_all = self._pattern.findall
        normalize_case = str.lower if self._lowercase else str
        pre_tokens = [
            find_all(normalize_case(word)) if is_latin else list(self._split_any(word))
            for word, is_latin in zip(
                words.to_numpy(zero_copy_only=False),
                latin_mask.to_numpy(zero_copy_only=False),
            )
        ]
        return pa.array(pre_tokens, pa.list_(pa.binary()))

    def _split_any(self, word: str) -> Iterator[bytes]:
        for part in re.split(self._added_pattern, word):
            if part in self._added:
                yield _ADDED_TOKEN_MARKER + b"%d" % self._added[part]
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                yield from (
                    _token_to_bytes(pre_token)
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each pre-token."""
        is_added = pc.starts_with(pre_tokens, _ADDED_TOKEN_MARKER)
        data, offsets = byte_view(pc.if_else(is_added, _ADDED_TOKEN_MARKER, pre_tokens))
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        added_ids = [
            int(pre_token[1:]) for pre_token in pre_tokens.filter(is_added).to_pylist()
        ]
        symbols[last_positions[is_added.to_numpy(zero_copy_only=False)]] = added_ids
        merged_ids, merged_offsets = PairIndex(
            symbols, offsets, self._merges
        ).merge_all()
        return split_at_offsets(merged_ids.astype(ID_TYPE), merged_offsets)


def encode_documents(
    docs_df: DataFrame, codec: BpeCodec, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    If ``decode`` is set, the same task also adds the output of ``decode_documents``. Null text is treated as
    empty and has no ids. Special tokens that appear literally in a text map to their ids, as in the library.
    """

    def encode(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for ids in codec.encode(texts):
            columns = {
                "token_ids": ids.cast(pa.binary()),
                "n_tokens": np.diff(byte_view(ids)[1]) // ID_TYPE.itemsize,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if decode else {})
            )

    schema = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    return derive_columns(docs_df, valid_text().alias("text"), encode, schema)


def decode_documents(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Replace packed ``token_ids`` with ``decoded`` text. Null is treated as empty; unknown ids raise an error."""

    def decode(ids: pa.Array) -> Iterator[pa.RecordBatch]:
        for chunk in iter_slices(ids, 2 * MIB):
            yield pa.record_batch({"decoded": codec.decode(ids[chunk])})

    return derive_columns(
        encoded_df,
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
        decode,
        "decoded string",
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _get_component_steps(component: dict | None, field: str) -> list[dict]:
    return [] if component is None else component.get(field, [component])


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _KEEP_WHITESPACE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (_KEEP_WHITESPACE_PATTERN, _DROP_WHITESPACE_PATTERN):
            return pattern
    raise ValueError("unsupported pre-tokenizer")


def _require_supported(spec: dict, normalizers: list[dict]) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "normalizer": any(step not in _NORMALIZERS for step in normalizers),
        "decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "added token": any(
            re.search(r"\s", token["content"]) or any(map(token.get, token_options))
            for token in added_tokens
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"unsupported {', '.join(component for component, is_unsupported in unsupported.items() if is_unsupported)}"
        )
