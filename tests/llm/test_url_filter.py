import pyarrow as pa
import pytest

from joinwave.errors import ConfigurationError
from joinwave.llm import queries, queries_sql
from joinwave.llm.cascade import build_cascade
from joinwave.llm.url_filter import apply_url_rules
from tests.helpers import physical_plan, table
from tests.llm.corpus import assert_matches_sql, assert_rows

RULES_SCHEMA = "verdict string, host string, path string"


def test_job_matches_sql_without_join_or_shuffle(spark, data_root):
    result = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    assert_matches_sql(result, queries_sql.URL_VERDICTS, data_root / "sf0.1")
    assert "Join" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )


def test_handles_edge_case_urls_and_rules(spark):
    edge_case_rules = [
        ("allow", "B.org", None),
        ("block", "b.org", "/x"),
        ("allow", "a.b.org", ""),
        ("block", None, "/"),
    ]
    rules = table(
        spark,
        RULES_SCHEMA,
        [
            *queries.URL_RULES,
            *edge_case_rules,
            ("allow", "net", "/fr/"),
            ("block", "o", "rg/"),
        ],
    )
    long_host = "a." * 20_000 + "net"
    expected = [
        (None, "", "", None, "unknown"),
        ("example.com/en/", "", "", None, "unknown"),
        (
            "HTTP://WWW.Example.COM/en/x?q#f",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "unknown"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "unknown"),
        ("://É.net/fr/\n😀", "É.net", "/fr/\n😀", "net/fr/", "block"),
        ("file:///es/", "", "/es/", None, "unknown"),
        ("http://org/", "org", "/", None, "unknown"),
        ("http://b.org", "b.org", "", "b.org", "allow"),
        ("http://a.b.org/x", "a.b.org", "/x", "a.b.org", "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
    ] * 2
    pages = table(
        spark,
        "url string, host int, rule int, key int",
        [(row[0], 0, 0, 0) for row in expected],
    )
    assert_rows(
        apply_url_rules(pages, rules, "unknown").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert_rows(
        apply_url_rules(pages, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * len(expected),
    )


def test_filter_cascade_is_exact_and_compact(spark):
    universe = spark.range(60_000, numPartitions=3).selectExpr(
        "id", "concat('host', id) AS key"
    )
    members = universe.filter("id % 20 = 0")
    cascade = build_cascade(members, universe)
    is_member = cascade.contains(pa.array([f"host{i}" for i in range(60_000)]))
    assert is_member.tolist() == [i % 20 == 0 for i in range(60_000)]
    assert len(cascade.levels) >= 3 and cascade.size < 3 * 3000
    with pytest.raises(ConfigurationError):
        build_cascade(members, universe, max_bytes=100)
