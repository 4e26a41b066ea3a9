import shutil
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from joinwave.llm import dac, queries
from joinwave.llm.token_files import (
    open_token_file,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.helpers import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    generate_text,
    read_rows,
    with_edge_case_ids,
)


def pack_token_ids(tokenizer, text) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def test_job_matches_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    ):
        packed_ids = pack_token_ids(tokenizer, text)
        expected.append((doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        start += len(packed_ids) // 4
    assert_rows(queries.token_id_files(spark, str(data_root / "sf0.001")), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, name):
    tokenizer_path = queries.tokenizer_file(name)
    output_dir = tmp_path / "token files é"
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text("long", 20_000),
            *(generate_text(i, 30) for i in range(30)),
        ]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows),
            str(output_dir),
            tokenizer_path,
            end_id=2,
            tokens_per_file=100,
        )
    entry = read_manifest(spark, str(output_dir)).orderBy("start").first()
    # Orphan files left by failed tasks must not be read as part of the corpus.
    shutil.copy(output_dir / entry.file, output_dir / "tokens-000000-0000-lost.dac")

    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert sorted(repr((row.doc_id, bytes(row.token_ids))) for row in stored) == sorted(
        repr((doc_id, pack_token_ids(tokenizer, text))) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    with open_token_file((output_dir / entry.file).as_uri()) as file:
        assert (
            len(file.tokens) == entry.n_tokens and file.tokens[entry.n_tokens - 1] == 2
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(output_dir), tokenizer_path, end_id=2
        )


@pytest.mark.parametrize(
    "count, bits", [(0, 8), (1, 32), (512, 16), (513, 8), (5000, 24), (5000, 32)]
)
def test_dac_supports_random_access_with_bounded_reads(count, bits):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    encoded = b"".join(section.tobytes() for section in dac.encode(values))
    read_sizes = []

    def read(size, offset):
        read_sizes.append(size)
        return encoded[offset : offset + size]

    reader = dac.Reader(read)
    assert reader.between(0, count).tolist() == values.tolist()
    assert (
        reader.between(count // 3, count // 2).tolist()
        == values[count // 3 : count // 2].tolist()
    )
    for position in range(count):
        read_sizes.clear()
        assert reader[position] == values[position]
        assert sum(read_sizes) <= 4 + 3 * (64 + 8)
    with pytest.raises(IndexError):
        reader.between(0, count + 1)
