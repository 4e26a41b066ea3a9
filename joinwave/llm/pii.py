"""Anchor-based PII detection and masking.

A single Aho-Corasick pass finds every anchor in a text, such as at-signs, digits, URL scheme separators
and keywords. A parser for each PII kind then expands its anchors into spans (see ``pii_parsers``), so
text without anchors costs only that one pass. No shuffle is required.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm import pii_parsers as parsers
from joinwave.llm.rows import valid_text, with_derived_columns

# The parser and anchors for each PII kind, in reporting order.
_RULES: dict[str, tuple[parsers.Parser, Iterable[str]]] = {
    "email": (parsers.parse_email, "@"),
    "ip": (parsers.parse_ip, string.digits),
    "card": (parsers.parse_card, string.digits),
    "phone": (parsers.parse_phone, "+"),
    "number": (parsers.parse_crowded_number, string.digits + "+"),
    "ipv6": (parsers.parse_ipv6, ":"),
    "login": (parsers.parse_login, ["://"]),
    "secret": (
        parsers.parse_secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
    ),
    "account": (parsers.parse_account, ["account", "acct", "iban", "ssn"]),
}
KINDS = tuple(_RULES)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

PiiMatch = tuple[str, int, int]


def find_pii(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start`` and exclusive ``end`` of each match in ``text``.

    Offsets are in code points. Matches follow the order of ``kinds``, then start offset. Matches of the
    same kind never overlap, but different kinds may. A candidate that fails validation is discarded
    entirely. Null or empty text has no matches.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([matches for _, matches in _scan(texts, kinds)], _SPANS_TYPE)

    return docs.withColumn("pii", find_spans(valid_text()))


def mask_pii(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``, and update ``n_chars`` if present.

    Overlapping matches are merged into one placeholder that uses the first match's kind. Rows without
    matches, including those with null text, are unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask(text, matches) if matches else None
                for text, matches in _scan(texts, kinds)
            ],
            pa.string(),
        )

    def updated_columns(masked_text: Column) -> dict[str, Column]:
        columns = {"text": masked_text, "n_chars": F.length(masked_text)}
        existing = {
            name: value for name, value in columns.items() if name in docs.columns
        }
        return {
            name: F.coalesce(value.cast(docs.schema[name].dataType), name)
            for name, value in existing.items()
        }

    return with_derived_columns(docs, mask_texts(valid_text()), updated_columns)


def _scan(
    texts: pa.Array, kinds: Sequence[str]
) -> Iterator[tuple[str, list[PiiMatch]]]:
    automaton = _build_automaton(kinds)
    for value in texts:
        text, cursors, matches = value.as_py(), [0] * len(kinds), []
        for last_idx, (length, anchor_parsers) in automaton.iter(text):
            start = last_idx + 1 - length
            for kind_idx, parse in anchor_parsers:
                if start >= cursors[kind_idx]:
                    cursors[kind_idx], span = parse(
                        text, start, last_idx + 1, cursors[kind_idx]
                    )
                    if span:
                        matches.append((kind_idx, *span))
        yield text, [
            (kinds[kind_idx], start, end) for kind_idx, start, end in sorted(matches)
        ]


def _build_automaton(kinds: Sequence[str]) -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind_idx, kind in enumerate(kinds):
        parse, anchors = _RULES[kind]
        for anchor in {
            variant
            for anchor in anchors
            for variant in (anchor, anchor.upper(), anchor.title())
        }:
            parsers_by_anchor[anchor].append((kind_idx, parse))
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def _mask(text: str, matches: list[PiiMatch]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(matches, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
