"""Tests that token-indexed URL filtering matches brute-force rule evaluation. All URLs are synthetic."""

import random
import re

import pytest

from panelkit.llm import url_filters
from panelkit.llm.queries import URL_RULES
from panelkit.llm.url_filters import (
    find_candidate_rules,
    drop_blocked,
    classify_urls,
    parse_rules,
)
from panelkit.runtime import create_small_df
from tests.helpers import rows
from tests.llm.corpora import preserves_conflicting_columns, with_conflicting_columns


def _make_rules(spark, lines):
    return parse_rules(
        create_small_df(spark, ({"value": line} for line in lines), "value string")
    )


def _pages(spark, id_url_pairs):
    return create_small_df(
        spark,
        ({"page_id": page_id, "url": url} for page_id, url in id_url_pairs),
        "page_id long, url string",
    )


def _matches_pattern(pattern: str, address: str, pos: int, anchor_end: bool) -> bool:
    if not pattern:
        return pos == len(address) or not anchor_end
    if pattern[0] == "*":
        return any(
            _matches_pattern(pattern[1:], address, next_pos, anchor_end)
            for next_pos in range(pos, len(address) + 1)
        )
    char = address[pos : pos + 1]
    matches = (
        not re.match(r"[\w.%-]", char) if pattern[0] == "^" else pattern[0] == char
    )
    return matches and _matches_pattern(
        pattern[1:], address, pos + len(char), anchor_end
    )


def _brute_force_verdict(lines, address: str) -> tuple:
    host = re.split("[/?]", address)[0]
    matched_rules = []
    for line in lines:
        pattern = line.removeprefix("@@")
        label_starts = [0, *(pos + 1 for pos, char in enumerate(host) if char == ".")]
        starts = (
            label_starts
            if pattern.startswith("||")
            else [0] if pattern[0] == "|" else range(len(address) + 1)
        )
        if any(
            _matches_pattern(pattern.strip("|"), address, start, pattern.endswith("|"))
            for start in starts
        ):
            matched_rules.append(
                (pattern.strip("|"), "block" if pattern == line else "allow")
            )
    return min(
        matched_rules,
        key=lambda rule: (-len(rule[0]), rule[1] == "allow", rule[0]),
        default=(None, "allow"),
    )


@pytest.mark.parametrize("index_is_large", [False, True])
def test_verdicts_match_brute_force_on_random_patterns(
    spark, monkeypatch, index_is_large
):
    if index_is_large:
        monkeypatch.setattr(
            url_filters, "broadcast_if_small", lambda index_df: index_df.hint("merge")
        )
    rng = random.Random(0)
    alphabet = ["a", "b", "ab", "7", ".", ".", "/", "/", "-", "?", "+", "\\"]
    addresses = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(600)
    ]
    bodies = [
        "".join(rng.choices([*alphabet, "*", "^"], k=rng.randint(3, 5)))
        for _ in range(250)
    ]
    lines = [
        rng.choice(["", "@@"])
        + rng.choice(["", "|", "||"])
        + body
        + rng.choice(["", "|"])
        for body in bodies
    ]
    pages_df = _pages(
        spark, enumerate(f"https://{address}#a/b" for address in addresses)
    )
    expected = [
        (page_id, *_brute_force_verdict(lines, address))
        for page_id, address in enumerate(addresses)
    ]
    assert (
        rows(
            classify_urls(pages_df, _make_rules(spark, lines)),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )
    assert len({rule for _, rule, _ in expected}) > 30


def test_parses_and_classifies_host_and_path_edge_cases(spark):
    long_host = "a." * 100_000 + "net"
    cases = {
        "HTTP://Shop.Example.NET/en/1?x#y": (
            "shop.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/\n": ("example.net", "/EN/\n", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/?to=http://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://a.com?b.net/": ("a.com", "", None, "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        **dict.fromkeys([None, "", "a.net/"], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        _pages(spark, [(page_id, url) for url in cases for page_id in (None, 1, 1)]),
        "address",
        "host",
    )
    result = classify_urls(
        pages_df.drop("verdict"),
        _make_rules(spark, [*URL_RULES * 2, None, " ", "! net", "||"]),
    ).collect()
    assert len(result) == 3 * len(cases) and all(
        row[-4:] == cases[row.url] for row in result
    )
    allowed_rows = drop_blocked(
        pages_df, _make_rules(spark, URL_RULES), default="block"
    ).collect()
    assert (
        len(allowed_rows) == 6
        and preserves_conflicting_columns(allowed_rows)
        and {row.host for row in allowed_rows} == {"host"}
    )


def test_candidate_rules_are_joined_on_rare_tokens_only(spark):
    addresses_df = spark.range(500).selectExpr(
        "concat('www.site', id, '.example.com/news/') AS address"
    )
    rules_df = _make_rules(
        spark, [f"||site{i}.example.com/news/" for i in range(0, 1000, 2)]
    )
    assert find_candidate_rules(addresses_df, rules_df).count() == 250


def test_handles_many_wildcards_on_long_url_and_empty_inputs(spark):
    pages_df = _pages(spark, [(1, "http://" + "a" * 200_000)])
    wildcard_rules_df = _make_rules(spark, ["a*" * 20 + "b"])
    for rules_df in (wildcard_rules_df, _make_rules(spark, [])):
        assert rows(classify_urls(pages_df, rules_df), "rule", "verdict") == [
            (None, "allow")
        ]
    assert classify_urls(_pages(spark, []), wildcard_rules_df).collect() == []
