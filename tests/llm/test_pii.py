import random
import re
from hashlib import sha256

from joinwave.llm import queries
from joinwave.llm.pii import find_pii, mask_pii
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_rows, documents, read_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    values = [
        digit * 2 if i % 2 else digit
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_with_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_job_matches_regex_reference(spark, data_root):
    texts = dict(read_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    result = queries.pii_spans(spark, str(data_root / "sf0.01")).collect()
    assert len(result) == len(texts) and any("secret" in row.spans for row in result)
    for row in result:
        expected_spans = find_pii_with_regex(texts[row.doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in PATTERNS
        )


def test_fuzzed_texts_match_regex_reference(spark):
    # Concatenate synthetic fragments at random to produce adjacent and overlapping candidate matches.
    fragments = [
        *"@@..-+ ()😀٣",
        "a",
        "b.c",
        "1.2",
        ".25",
        ".256",
        "007",
        "4111 1111",
        "11111111",
        "+49 30",
        "555-01",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(4000)),
    ]
    result = find_pii(
        documents(spark, [(None, text) for text in texts]), list(PATTERNS)
    ).collect()
    assert len(result) == len(texts) and {
        span.kind for row in result for span in row.pii
    } == set(PATTERNS)
    for row in result:
        assert list(map(tuple, row.pii)) == find_pii_with_regex(row.text)


def test_masks_pii_and_preserves_other_text(spark):
    # All of these addresses, credentials and account numbers are synthetic.
    cases = {
        "😀 mail ann@example.org, from 10.0.0.1.": "😀 mail <EMAIL>, from <IP>.",
        "call +1 (555) 010-9999 or pay 4111-1111-1111-1111": "call <PHONE> or pay <CARD>",
        "+1 (555) 010-9999 4111111111111111 10.0.0.1": "<NUMBER> <NUMBER> <IP>",
        "4111111111111111@10.0.0.1": "<EMAIL>",
        "ftp://ann:pw1@localhost/file": "ftp://<LOGIN>@localhost/file",
        'DB_PASSWORD=made-up-123. token = "0000aaaa1111"': 'DB_PASSWORD=<SECRET>. token = "<SECRET>"',
        "IBAN: GB82 WEST 1234 5698 7654 32 and account no. 12-345678": "IBAN: <ACCOUNT> and account no. <ACCOUNT>",
        "at [2001:db8::7]:80": "at [<IPV6>]:80",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "version 1.2.3 at 12:30:45, 300.1.1.1 or a@b",
        "4111-1111-1111-1112",
        "add::face",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "1" * 100_000,
        "a" * 100_000 + "@" * 50_000,
        "+1" + " " * 100_000,
        "token: anything",
    ]
    cases |= {text: text for text in non_pii_texts}
    docs = documents(spark, [*enumerate(cases)] * 2)
    masked = mask_pii(docs)
    assert masked.dtypes == docs.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in enumerate(cases.values())
    ]
    assert_rows(masked.select("doc_id", "text", "n_chars"), expected * 2)
