"""Check indexed URL rule matching against brute-force matching. All URLs are made up."""

import re
from random import Random

import pytest

from caretables.llm import queries
from caretables.llm.statements import URL_VERDICTS_SQL
from caretables.llm.url_filter import (
    index_rules,
    apply_url_rules,
    create_rule_table,
    build_unwanted_host_rules,
)
from caretables.sources.local import create_local_df
from tests.comparing import assert_tables_equal, sort_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import with_clashing_columns

RULE_SCHEMA = "verdict string, rule string, priority int"


def pages(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string").selectExpr(
            "*", "0 AS host"
        )
    )


def matches_rule(rule: str, host: str, path: str) -> bool:
    def to_regex(pattern: str) -> str:
        return "".join(
            {"*": ".*", "^": r"(?:(?<!\w)|(?!\w))"}.get(char, re.escape(char))
            for char in pattern
        )

    host_pattern, slash, path_prefix = rule.partition("/")
    return bool(
        re.fullmatch(rf"(.*\.)?{to_regex(host_pattern)}", host)
        and re.match(to_regex(slash + path_prefix), path)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = {
        "HTTP://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.net/a.com/de/\n": ("É.net", "/a.com/de/\n", None, "allow"),
        "http://big-casino.net": ("big-casino.net", "", "*^casino^*", "block"),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", "allow"),
        "http://roads.net/ads": ("roads.net", "/ads", None, "allow"),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    rules = [
        (verdict, rule, 1) for rule, verdict in queries.SITE_RULES.items()
    ] + build_unwanted_host_rules()
    verdicts_df = apply_url_rules(
        pages(spark, [(None, url) for url in expected] * 2),
        create_rule_table(spark, rules),
    )
    expected_rows = sort_rows([(url, *fields) for url, fields in expected.items()] * 2)
    assert (
        to_sorted_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
        == expected_rows
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_indexed_lookup_matches_brute_force(spark):
    rng = Random(1)

    def random_string(alphabet: list[str]) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, 5)))

    urls = [
        (
            random_string(["a", "b", "ab", ".", "-"]),
            "/" + random_string(["a", "b", "/", "+", "("]),
        )
        for _ in range(1500)
    ]
    patterns = {
        random_string([*"aab..-*^"])
        + rng.choice(["", "/" + random_string([*"aab/+(*^"])])
        for _ in range(300)
    }
    rules = [
        (rng.choice(["allow", "block"]), pattern, rng.randint(0, 1))
        for pattern in sorted(patterns)
    ]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (priority, len(rule), verdict, rule)
            for verdict, rule, priority in rules
            if matches_rule(rule, host, path)
        ]
        return max(matches, default=(0, 0, "unknown", None))[2:]

    rules_df = create_local_df(
        spark, [*rules, rules[0], ("block", None, 9), (None, "*", 9)], RULE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(f"http://{host}{path}" for host, path in urls)),
        rules_df,
        "unknown",
    )
    assert to_sorted_tuples(verdicts_df, "page_id", "verdict", "rule") == [
        (page_id, *find_best_match(*url)) for page_id, url in enumerate(urls)
    ]


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = create_local_df(
        spark,
        [[token] for token in "com com com shop shop news".split()],
        "token string",
    )
    rules = [
        ("block", rule, 0)
        for rule in ("shop.com/news/", "shop.com/news", "*news.com", "*news*")
    ]
    assert dict(
        to_sorted_tuples(
            index_rules(create_rule_table(spark, rules), tokens_df),
            "ruling.rule",
            "token",
        )
    ) == {
        "shop.com/news/": "news",
        "shop.com/news": "shop",
        "*news.com": "com",
        "*news*": "",
    }


def test_empty_tables(spark):
    assert (
        to_sorted_tuples(
            apply_url_rules(
                pages(spark, []), create_rule_table(spark, build_unwanted_host_rules())
            )
        )
        == []
    )
    assert to_sorted_tuples(
        apply_url_rules(
            pages(spark, [(1, "http://a.org/")]), create_rule_table(spark, [])
        ),
        "verdict",
    ) == [("allow",)]


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.url_verdicts(spark, tables), run_sql(tables, URL_VERDICTS_SQL)
    )
