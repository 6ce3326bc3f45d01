import random
import re
from itertools import product

from pyspark.sql import functions as F

from knotwork.llm import jobs
from knotwork.llm.recipe import SITE_RULES
from knotwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpus import sorted_row_reprs, write_tables
from tests.support.tables import create_df, read_export, records, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string"


def reference_filter_decision(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = []
    for verdict, rule in SITE_RULES:
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            matching_rules.append((len(rule), rule, verdict))
    return host, path, *max(matching_rules, default=(0, None, ALLOW))[1:]


def matches_at(pattern: str, address: str, pos: int) -> bool:
    first = pattern[:1]
    rest = pattern[1:]
    char = address[pos : pos + 1]
    if pattern in ("", "|"):
        return not pattern or not char
    if first == "*":
        return any(
            matches_at(rest, address, next_pos)
            for next_pos in range(pos, len(address) + 1)
        )
    if first == "^" and pos in (0, len(address)) and matches_at(rest, address, pos):
        return True
    return (
        bool(char)
        and (not char.isalnum() if first == "^" else char == first)
        and matches_at(rest, address, pos + 1)
    )


def test_pattern_rules_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["ad", "ads", "X", "a1", "/", "/", ".", "-", "="]

    def make_random_text(choices: list[str], max_fragments: int) -> str:
        return "".join(rng.choices(choices, k=rng.randint(3, max_fragments)))

    def matches(pattern: str, address: str) -> bool:
        host = address.partition("/")[0]
        is_anchored = pattern.startswith("||")
        starts = [
            pos
            for pos in range(len(address) + 1)
            if not is_anchored or pos == 0 or host[pos - 1 : pos] == "."
        ]
        return any(
            matches_at(pattern.removeprefix("||").lower(), address.lower(), pos)
            for pos in starts
        )

    anchors = [("", "")] * 4 + [("||", ""), ("", "|")]
    patterns = {
        make_random_text([*fragments, "*", "^", "^"], 5).join(rng.choice(anchors))
        for _ in range(150)
    }
    patterns = {pattern for pattern in patterns if sum(map(str.isalnum, pattern)) > 1}
    addresses = [
        f"{make_random_text(['ad', 'ads', 'x', '.'], 5)}/{make_random_text(fragments, 8)}"
        for _ in range(600)
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, *enumerate(f"http://{address}" for address in addresses)
    )
    classified_df = classify_urls(
        pages,
        build_rule_table(spark, patterns=[(BLOCK, pattern) for pattern in patterns]),
    )
    expected_rules = [
        max(
            [
                (0, None),
                *((len(rule), rule) for rule in patterns if matches(rule, address)),
            ]
        )[1]
        for address in addresses
    ]
    assert len(set(expected_rules)) > 30 and collect_sorted_tuples(
        classified_df, "page_id", "rule"
    ) == list(enumerate(expected_rules))


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    # These URLs are synthetic test data.
    hosts = ["example.org", "A.Example.ORG", "badexample.org", "org", "example.org:80"]
    hosts += ["É.com", "org.net", "", "a\n.com"]
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/es",
        "/en/1",
        "/en/123?x",
        "/en/2#/en/1",
        "?/es/",
        "/de/a://org/",
        "/fr/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        f"x://{'a.' * 50_000}com/de/{'b' * 100_000}",
        urls[2],
        urls[2],
    ]
    urls += [page["url"] for page in read_export(sample_dir, "pages")]
    rows = [*enumerate(urls), (None, urls[2]), (2, urls[2])]
    classified_df = jobs.url_verdicts(
        spark, write_tables(tmp_path, pages=create_df(spark, PAGES_SCHEMA, *rows))
    )
    assert sorted_row_reprs(
        collect_sorted_tuples(classified_df.drop("pattern"))
    ) == sorted_row_reprs(
        (page_id, *reference_filter_decision(url)) for page_id, url in rows
    )


def test_patterns_and_precedence(spark):
    blocked = [
        "^casino^",
        "||ads.",
        "/b/*/click^",
        ".exe|",
        "track",
        "/tie/",
        "(x)",
        "",
        None,
    ]
    patterns = [
        (ALLOW, "/casino/history"),
        (ALLOW, "/tie/"),
        *[(BLOCK, pattern) for pattern in blocked],
    ]
    rules = build_rule_table(spark, [(ALLOW, "Good.test")], patterns)
    expected = {
        "a.test/x-CASINO": ("^casino^", BLOCK),
        "casino.test/": ("^casino^", BLOCK),
        "a.test/casinos": (None, ALLOW),
        "a.test/casino/history": ("/casino/history", ALLOW),
        "www.good.test/casino": ("Good.test", ALLOW),
        "good.tests/casino": ("^casino^", BLOCK),
        "x.ads.test/": ("||ads.", BLOCK),
        "loads.test/ads.html": (None, ALLOW),
        "a.test/b/1/2/click?x": ("/b/*/click^", BLOCK),
        "a.test/a.exe#top": (".exe|", BLOCK),
        "a.test/a.exe/info": (None, ALLOW),
        "a.test/?q=backtracking": ("track", BLOCK),
        "a.test/tie/": ("/tie/", BLOCK),
        "a.test/(x)": ("(x)", BLOCK),
        "a.test/x/": (None, ALLOW),
    }
    pages = create_df(spark, "address string", *zip(expected)).withColumn(
        "url", F.concat(F.lit("http://"), "address")
    )
    classified_df = classify_urls(
        pages.withColumns({"Verdict": F.lit(1), "token": F.lit(2)}), rules
    )
    assert classified_df.columns == [
        "address",
        "url",
        "token",
        "host",
        "path",
        "rule",
        "kind",
        "verdict",
    ]
    assert {
        row["address"]: (row["rule"], row["verdict"]) for row in records(classified_df)
    } == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = build_rule_table(
        spark,
        [(BLOCK, "example.org/en/1")],
        [(BLOCK, "/common/rare/partial"), (BLOCK, "a*b")],
    )
    tokens = create_df(
        spark, "token string", *zip(["example", "example", "org", "en", "en", "common"])
    )
    assert collect_sorted_tuples(index_rules(rules, tokens), "rule", "token") == [
        ("/common/rare/partial", "rare"),
        ("a*b", ""),
        ("example.org/en/1", "org"),
    ]


def test_empty_tables(spark):
    assert (
        records(
            classify_urls(
                create_df(spark, PAGES_SCHEMA), build_rule_table(spark, SITE_RULES)
            )
        )
        == []
    )
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, (1, "http://a.test/")),
        build_rule_table(spark),
        default=BLOCK,
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, BLOCK)]
