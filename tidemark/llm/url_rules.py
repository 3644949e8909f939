"""URL filtering with any number of allow/block rules, using only DataFrame functions.

Each rule is indexed by whichever of its literal tokens is least frequent in the URLs. URLs are
joined to this inverted index on their tokens, and only the candidate rules' regexes are evaluated.
The cost therefore scales with the number of candidate matches rather than URLs times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from tidemark.llm.addresses import ascii_lower, url_host, url_path, url_query
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Catch-all token added to every URL; the join key for rules that have no complete literal token.
_ANY_TOKEN = ""
_DOMAIN_START = r"\A(?:[^/?]*\.)?"
_WILDCARDS = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\z)"}


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile ``(verdict, host, path)`` rules, which take precedence over all pattern rules.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty. Rules with a null host or verdict are dropped.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    regex = concat(
        lit(_DOMAIN_START),
        _escape_regex(host),
        lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), path)
    return _compile_rules(rules, concat(host, path), regex, literal, is_site=True)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile ``(verdict, pattern)`` rules, matched case-insensitively on host, path and query.

    ``*`` matches any text. ``^`` matches the start, the end, or one character other than an ASCII
    letter or digit. A leading ``||`` anchors to the start of the host or one of its labels, and a
    trailing ``|`` anchors to the end. Rules with a null pattern or verdict are dropped.
    """
    pattern = col("pattern")

    def to_regex(symbol: Column) -> Column:
        wildcards = create_map(
            *[lit(text) for pair in _WILDCARDS.items() for text in pair]
        )
        return coalesce(try_element_at(wildcards, symbol), _escape_regex(symbol))

    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    symbols = regexp_extract_all(body, lit("[*^]|[^*^]+"), 0)
    regex = concat(
        lit("(?is)"),
        when(pattern.startswith("||"), _DOMAIN_START).otherwise(""),
        array_join(transform(symbols, to_regex), ""),
        when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    return _compile_rules(rules, pattern, regex, pattern, is_site=False)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching site ``rule`` or ``pattern``, and the ``verdict``.

    ``rules`` is any union of compiled rules. Matches are ranked with site rules first, then longest
    first, then block before allow. URLs that match no rule, are null or lack ``://`` get the
    default verdict. Each input row yields exactly one output row, even with duplicate rows or
    rules. Existing columns with the same names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "pattern", "verdict")
    url = pages["url"]
    address = concat(url_host(url), url_path(url), url_query(url))
    addresses = (
        pages.select(address.alias("address")).filter("address != ''").distinct()
    )
    best_matches = materialize(
        find_candidate_rules(materialize(addresses), rules)
        .filter(regexp_like("address", col("rule.regex")))
        .groupBy("address")
        .agg(F.max(col("rule").dropFields("regex")).alias("winner"))
    )
    # Force a sort-merge join: URLs compress so well that file size underestimates broadcast size.
    best_matches = best_matches.hint("merge")
    best_rule = best_matches["winner"]
    return pages.join(best_matches, address == best_matches["address"], "left").select(
        pages["*"],
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        when(best_rule["is_site"], best_rule["name"]).alias("rule"),
        when(~best_rule["is_site"], best_rule["name"]).alias("pattern"),
        coalesce(best_rule["verdict"], lit(default)).alias("verdict"),
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each ``address`` with every ``rule`` indexed by one of its tokens."""
    address_tokens = regexp_extract_all(ascii_lower("address"), lit("[a-z0-9]+"), 0)
    tokens = addresses.select(
        "address",
        explode(array_union(address_tokens, lit([_ANY_TOKEN]))).alias("token"),
    )
    token_sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_index = (
        rules.select("rule", explode_outer("tokens").alias("token"))
        .fillna(_ANY_TOKEN, "token")
        .join(tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule")
        .agg(min_by("token", token_sort_key).alias("token"))
    )
    return salted_join(tokens, materialize(rule_index), ["token"]).select(
        "address", "rule"
    )


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, literal: Column, is_site: bool
) -> DataFrame:
    """Build a ``rule`` struct that sorts by precedence and the whole ``tokens`` a match needs."""
    rule = struct(
        lit(is_site).alias("is_site"),
        length(name).alias("length"),
        col("verdict"),
        name.alias("name"),
        regex.alias("regex"),
    )
    whole_token_regex = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    return rules.filter(name.isNotNull() & isnotnull("verdict")).select(
        rule.alias("rule"),
        regexp_extract_all(ascii_lower(literal), lit(whole_token_regex), 0).alias(
            "tokens"
        ),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
