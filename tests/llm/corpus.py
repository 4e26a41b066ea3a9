"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "node",
    "group",
    "size",
    "rank",
    "score",
    "copies",
    "fingerprint",
    "kept",
    "pii",
    "n_tokens",
    "row",
    "key",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "  padded\x0band\x0cspaced  \n\n out ",
    "nul \0 byte\0",
    "1234 5678",
    "non breaking space   x",
    "ÀÉÎ İstanbul ΟΔΟΣ straße",
    "é ́ combining",
    "日本語のテキストです。",
    "emoji 😀👍🏽 end",
    "it's we'll THEY'RE 'quoted'",
    "<|endoftext|>a  <|endoftext|> b<|startoftext|>",
    "a" * 1001,
]


def generate_text(seed, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows, plus conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).coalesce(3)


def with_edge_case_ids(texts) -> list[tuple]:
    """Assign random IDs to the texts, then append a duplicate row, a duplicate ID and a null ID."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[-1],
        (ids[0], generate_text("same id", 90)),
        (None, generate_text("no id", 90)),
    ]


def read_rows(data_dir, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def label_components(ids, has_edge) -> list:
    """Label each row with the smallest non-null ID in its connected component, as defined by ``has_edge(i, j)``."""
    labels = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        for node in component:
            labels[node] = min(
                (ids[other] for other in component if ids[other] is not None),
                default=None,
            )
    return labels


def assert_rows(result, expected) -> None:
    actual_counts = Counter(map(tuple, result.collect()))
    expected_counts = Counter(map(tuple, expected))
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def assert_matches_sql(result, sql: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for name in ("embeddings", "pages"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
