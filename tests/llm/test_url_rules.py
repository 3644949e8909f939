import random
import re

from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, uses_python_udf, read_sample_rows
from tidemark.llm import queries
from tidemark.llm.url_rules import (
    find_candidate_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)

SITE_RULES_SCHEMA = "verdict string, host string, path string"
PATTERN_RULES_SCHEMA = "verdict string, pattern string"


def brute_force_site_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_sample_page_verdicts_match_brute_force(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert not uses_python_udf(result_df)
    actual = collect_sorted(result_df)
    for row, page in zip(actual, read_sample_rows(sample_dir, "pages"), strict=True):
        host, path, rule, verdict = brute_force_site_verdict(
            page["url"], queries.SITE_RULES
        )
        verdict = verdict or ("block" if row.pattern else "allow")
        assert row[:5] == (page["page_id"], host, path, rule, verdict)
    assert any(row.pattern for row in actual)


def test_indexed_site_rules_match_brute_force(spark):
    rng = random.Random(4)
    parts = [*"aBÜ..//?#+\n", "ab", "com", ".com", "en", ":8"]
    urls = [None, "", "a.com/en", "://", "x://a.com", "x://y://a.com/"]
    urls += ["http://" + "".join(rng.choices(parts, k=1 + i % 7)) for i in range(4_000)]
    hosts = ["com", "a", "a.com", "b.com", "Ü.com", "+"]
    paths = ["", "/", "/a", "/B", "/en/", "/+"]
    rules = [
        (rng.choice(["allow", "block"]), host, path) for host in hosts for path in paths
    ]
    rules_df = compile_site_rules(
        spark.createDataFrame(
            [*rules, rules[0], ("block", None, "/")], SITE_RULES_SCHEMA
        )
    )
    actual = collect_sorted(
        apply_url_rules(pages(spark, urls), rules_df, default="unknown")
    )
    expected = [brute_force_site_verdict(url, rules) for url in urls]
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        (*fields, verdict or "unknown") for *fields, verdict in expected
    ]


def test_pattern_syntax(spark):
    cases = {
        "http://x.org/Casino?": "^casino^",
        "http://casino": "^casino^",
        "http://casinos.org/": None,
        "http://x.org/#casino": None,
        "http://m.ads.x.org/": "||ads^",
        "http://loads.org/ads/": None,
        "http://x.org/a/banner/1/b.gif": "/banner/*.gif",
        "http://x.org/banner/bxgif": None,
        "http://x.org/setup.exe": ".exe|",
        "http://x.org/setup.exec": None,
        "http://x.org/?q=xxtrackerxx": "track*er",
        "http://x.org/help/casino": "/help/casino",
    }
    rules = [("allow" if "help" in p else "block", p) for p in set(cases.values()) if p]
    rules_df = compile_pattern_rules(
        spark.createDataFrame([*rules, ("block", None)], PATTERN_RULES_SCHEMA)
    )
    actual = collect_sorted(apply_url_rules(pages(spark, cases), rules_df))
    assert {row.url: row.pattern for row in actual} == cases
    assert [row.verdict for row in actual[-2:]] == ["block", "allow"]


def test_candidate_rules_are_selected_by_rare_token(spark):
    rules = [("block", f"www.site{i}.com", "/") for i in range(200)]
    addresses = [(f"www.site{i}.com/page",) for i in range(100, 400)]
    candidates_df = find_candidate_rules(
        spark.createDataFrame(addresses, "address string"),
        compile_site_rules(spark.createDataFrame(rules, SITE_RULES_SCHEMA)),
    )
    assert candidates_df.count() == 100


def test_handles_duplicate_rows_column_name_collisions_and_empty_inputs(spark):
    rules_df = compile_site_rules(
        spark.createDataFrame([("block", "A.org", None)], SITE_RULES_SCHEMA)
    )
    rows = [(None, "http://a.org/" + "x/" * 50_000), (1, "http://a.org")] * 2
    df = spark.createDataFrame(rows, "page_id long, url string")
    df = df.withColumns(
        {name: lit(0) for name in ("host", "rule", "address", "winner")}
    )
    result_df = apply_url_rules(df, rules_df).select(
        "host", "rule", "verdict", "winner"
    )
    assert result_df.collect() == [("a.org", "a.org", "block", 0)] * 4
    assert {
        row.verdict for row in apply_url_rules(df, rules_df.limit(0)).collect()
    } == {"allow"}
    assert apply_url_rules(df.limit(0), rules_df).collect() == []
