"""Classify URLs against large allow/block lists, evaluating only the rules that share a rare token with each URL."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.columns import ascii_lower, unpack_row, pack_row
from knotwork.plans.scratch import materialize, release
from knotwork.plans.skew import (
    join_skewed,
    materialize_and_broadcast_if_small,
    where_in,
)

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"
_URL_PARTS_REGEX = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_REGEX = "[a-z0-9]+"
# A rule's token is a complete token in every matching URL only if it has non-wildcard delimiters on both sides.
_WHOLE_TOKEN_REGEX = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
_MATCH_ALL_TOKEN = ""
_ANY_SUBDOMAIN_REGEX = r"\A(?:[^/?]*\.)?"
_SEPARATOR_REGEX = r"(?:[^A-Za-z0-9]|\A|\z)"


def build_rule_table(
    spark: SparkSession,
    sites: Iterable[tuple[str, str]] = (),
    patterns: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Build a table of `kind`, `verdict` and `rule` from (verdict, rule) pairs. Large lists can be read from files."""
    rows = [(SITE, *site) for site in sites] + [
        (PATTERN, *pattern) for pattern in patterns
    ]
    if invalid_verdicts := {verdict for _, verdict, _ in rows} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW!r} or {BLOCK!r}, not {invalid_verdicts.pop()!r}"
        )
    return spark.createDataFrame(rows, "kind string, verdict string, rule string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, the highest-precedence matching `rule`, its `kind`, and the `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path runs from there to `?` or `#`. A `site` rule
    such as `example.org/en/` matches that host and its subdomains by path prefix. A `pattern` rule is matched against
    host, path and query, ignoring ASCII case: `*` matches any text, `^` matches a string boundary or non-alphanumeric
    character, a leading `||` anchors to the start of the host or one of its labels, and a trailing `|` anchors to the
    end. Precedence goes to site rules, then to the longest rule, then to `block`. Unmatched URLs get `default`.

    Each rule is indexed by its complete token that occurs in the fewest URLs in `pages`. Rules without a complete
    token are evaluated against every URL.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated. Duplicate rows get the same
    result, and each distinct URL is evaluated once. Empty and null rules are ignored. Other columns pass through
    unless their names collide with an added column. Empty input produces an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_REGEX, group) for group in (1, 2, 3)
    )
    parsed = pages.select(
        pack_row(),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    parsed = parsed.withColumn("address", F.concat("host", "path", "query"))

    addresses = materialize(parsed.select("address").distinct())
    tokens = F.array_append(
        F.regexp_extract_all(ascii_lower(F.col("address")), F.lit(_TOKEN_REGEX), 0),
        _MATCH_ALL_TOKEN,
    )
    url_tokens = addresses.select(
        "address", F.explode(F.array_distinct(tokens)).alias("token")
    )

    candidates = join_skewed(
        url_tokens,
        materialize_and_broadcast_if_small(index_rules(rules, url_tokens)),
        "token",
    )
    precedence = F.struct(
        F.col("kind") == SITE,
        F.length("rule"),
        F.col("verdict") == BLOCK,
        "rule",
        "kind",
        "verdict",
    )
    matches = candidates.filter(F.regexp_like("address", F.col("regex")))
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    verdicts = materialize_and_broadcast_if_small(
        best_matches.select("address", "best.rule", "best.kind", "best.verdict")
    )
    release(addresses)
    classified = join_skewed(parsed, verdicts, "address", "left").fillna(
        default, "verdict"
    )
    return unpack_row(classified, "host", "path", "rule", "kind", "verdict")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent `token` in `url_tokens`. Ties go to the longer token."""
    rule = F.col("rule")
    is_site = F.col("kind") == SITE
    site_host = ascii_lower(F.substring_index(rule, "/", 1))
    site_path = F.regexp_extract(rule, "(?s)/.*", 0)
    rule_text = F.when(
        is_site, F.concat(F.lit("."), site_host, F.lit("/"), site_path)
    ).otherwise(rule)
    rule_tokens = F.regexp_extract_all(
        ascii_lower(rule_text), F.lit(_WHOLE_TOKEN_REGEX), 0
    )
    regex = F.when(is_site, _build_site_regex(site_host, site_path)).otherwise(
        _build_pattern_regex(rule)
    )
    valid_rules = rules.filter((rule != "") & F.col("verdict").isin(ALLOW, BLOCK))
    candidates = valid_rules.select(
        "kind",
        "verdict",
        "rule",
        regex.alias("regex"),
        F.explode_outer(rule_tokens).alias("token"),
    )
    candidates = candidates.fillna(_MATCH_ALL_TOKEN, "token")

    occurrences = where_in(
        url_tokens.select("token"),
        materialize_and_broadcast_if_small(candidates.select("token").distinct()),
        "token",
    )
    with_counts = join_skewed(
        candidates, occurrences.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(
        F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    )["token"]
    return with_counts.groupBy("kind", "verdict", "rule", "regex").agg(
        rarest_token.alias("token")
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_site_regex(host: Column, path: Column) -> Column:
    return F.concat(
        F.lit(_ANY_SUBDOMAIN_REGEX),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )


def _build_pattern_regex(pattern: Column) -> Column:
    def to_regex(part: Column) -> Column:
        return (
            F.when(part.startswith("*"), ".*")
            .when(part == "^", _SEPARATOR_REGEX)
            .otherwise(_escape_regex(part))
        )

    parts = F.regexp_extract_all(
        F.regexp_replace(pattern, r"\A\|\||\|\z", ""), F.lit(r"\*+|\^|[^*^]+"), 0
    )
    start = F.when(pattern.startswith("||"), _ANY_SUBDOMAIN_REGEX)
    end = F.when(pattern.endswith("|"), r"\z")
    return F.concat_ws("", F.lit("(?is)"), start, F.transform(parts, to_regex), end)
