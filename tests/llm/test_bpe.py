import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from joinwave.llm import queries
from joinwave.llm.bpe import BpeCodec, decode_documents, encode_documents
from joinwave.llm.pair_index import Merges, PairIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    generate_text,
    read_rows,
    with_edge_case_ids,
)


def encode_with_reference_tokenizer(name, rows):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_job_matches_reference_tokenizer(spark, data_root):
    rows = read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, count, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, count, ids, text in encode_with_reference_tokenizer(
            "word_bpe_49k.json", rows
        )
    ]
    assert_rows(queries.bpe_round_trip(spark, str(data_root / "sf0.001")), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    # Synthetic inputs: every code point below U+0500 inside a word, and random mixes of edge-case fragments.
    code_point_texts = [" ".join(f"A{chr(code)}b{chr(code)}" for code in range(0x500))]
    fragments = [
        *"  \n\t'sSİΣß7½!aaá\u0085  　\x1c語😀\U0001e4d0",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *code_point_texts,
            *fuzz_texts,
            generate_text("one word", 4000).replace(" ", ""),
        ]
    )
    codec = BpeCodec.from_file(queries.tokenizer_file(name))
    expected = list(encode_with_reference_tokenizer(name, rows))

    encoded = encode_documents(documents(spark, rows), codec, decode=True)
    assert_rows(encoded.select("doc_id", "n_tokens", "token_ids", "decoded"), expected)
    decoded = decode_documents(encoded.select("token_ids"), codec)
    assert_rows(decoded, [row[-1:] for row in expected])


def test_merges_apply_in_rank_order_and_resolve_overlaps_left_to_right():
    merges = Merges.of([(1, 2, 3), (0, 0, 4), (4, 4, 5), (0, 1, 6), (4, 0, 7)])
    words = [[0] * 7, [0, 1, 2], [1], [2]]
    symbols, offsets = PairIndex(
        np.concatenate(words), np.cumsum([0, *map(len, words)]), merges
    ).merge_all()
    assert [word.tolist() for word in np.split(symbols, offsets[1:-1])] == [
        [5, 7],
        [0, 3],
        [1],
        [2],
    ]
    with pytest.raises(ValueError, match="must come after"):
        Merges.of([(3, 0, 4), (1, 2, 3)])


def test_rejects_unsupported_tokenizer_spec():
    spec = json.loads(
        Path(queries.tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="normalizer"):
        BpeCodec(json.dumps({**spec, "normalizer": {"type": "NFKC"}}))
