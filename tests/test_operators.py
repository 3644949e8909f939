"""Tests comparing the distributed operators with brute-force reference implementations."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    shiftright,
    when,
)

from tests.support import to_multiset
from tidemark.operators import graphs, lookups, markov, sequences, skew, update
from tidemark.operators.quantiles import values_at_ranks
from tidemark.operators.similarity import find_similar_pairs

pytestmark = pytest.mark.usefixtures("tiny_limits")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(3)
    keys = ["hot"] * 10 + ["warm"] * 3 + [f"cold{n}" for n in range(20)]
    rows = [
        (rng.choice(keys), pos, rng.choice([None, 1, 5, 70_000]))
        for pos in range(-9, 300)
    ]
    return spark.createDataFrame(rows, "key string, at int, value int")


@pytest.mark.parametrize("only_heavy", [False, True])
def test_blockwise_scan_matches_window_functions(skewed, only_heavy):
    block = shiftright("at", 2)
    value = col("value")
    value_or_zero = coalesce("value", lit(0))
    blocked_df = skewed.withColumn("block", block)
    scanned_df = sequences.add_running_columns(
        (
            sequences.block_skewed_keys(skewed, ["key"], block)
            if only_heavy
            else blocked_df
        ),
        ["key"],
        ["at"],
        number=sequences.row_number(),
        so_far=sequences.running_sum(value_or_zero),
        all=sequences.total(value),
        before=sequences.previous(value),
        after=sequences.next_value(value),
        recent=sequences.trailing_values(value_or_zero, 4),
    )
    window = Window.partitionBy("key").orderBy("at")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum(value_or_zero).over(window),
        F.sum(value).over(Window.partitionBy("key")),
        lag(value).over(window),
        lead(value).over(window),
        collect_list(value_or_zero).over(window.rowsBetween(-4, -1)).cast("string"),
    )
    actual_df = scanned_df.drop("block").withColumn(
        "recent", col("recent").cast("string")
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_block_of_tied_rows_is_split(skewed):
    time_col = when(col("at") % 3 == 0, col("at") % 17).otherwise(5)
    tiebreakers = ("time", shiftright("at", 3))
    blocked_df = sequences.block_skewed_keys(
        skewed.withColumn("time", time_col), ["key"], shiftright("time", 2), tiebreakers
    )
    numbered_df = sequences.add_running_columns(
        blocked_df, ["key"], ["time", "at"], number=sequences.row_number()
    )
    expected_col = row_number().over(Window.partitionBy("key").orderBy(time_col, "at"))
    assert to_multiset(numbered_df.select("at", "number")) == to_multiset(
        skewed.select("at", expected_col)
    )
    assert max(to_multiset(blocked_df.select("key", "block")).values()) < 20


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.select(nullif("key", lit("cold1")).alias("key"), "value")
    lookup = [("hot", 1), ("hot", 2), ("cold2", 3), (None, 4)]
    lookup = spark.createDataFrame(lookup, "key string, found int")
    assert to_multiset(skew.salted_join(df, lookup, ["key"], how)) == to_multiset(
        df.join(lookup, "key", how)
    )


def test_salted_join_is_correct_when_skewed_keys_exceed_limit(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    lookup_df = skewed.groupBy("key").count()
    assert [row.key for row in skew.find_skewed_keys(skewed, ["key"]).collect()] == [
        "hot"
    ]
    assert to_multiset(skew.salted_join(skewed, lookup_df, ["key"])) == to_multiset(
        skewed.join(lookup_df, "key")
    )


def test_key_filter_keeps_exactly_the_requested_keys(spark, skewed):
    keys_df = spark.createDataFrame(
        [("warm",), ("warm",), ("absent",), (None,)], "wanted string"
    )
    assert to_multiset(lookups.build_key_filter(keys_df)(skewed, "key")) == to_multiset(
        skewed.filter("key = 'warm'")
    )


def test_multiway_salted_join_matches_unsalted_join(spark, tiny_limits):
    row_counts = {
        "a": (30, 2, 1),
        "b": (1, 30, 2),
        "c": (13, 14, 15),
        "d": (40, 0, 1),
        None: (20, 1, 1),
    }
    dfs = [
        spark.createDataFrame(
            [
                (key, n % 9)
                for key, counts in row_counts.items()
                for n in range(counts[side])
            ],
            f"key string, value{side} int",
        )
        for side in range(3)
    ]
    expected_df = dfs[0].join(dfs[1], "key").join(dfs[2], "key")
    assert to_multiset(skew.multiway_salted_join(dfs, ["key"])) == to_multiset(
        expected_df
    )


def test_values_at_ranks_match_full_sort(skewed):
    df = skewed.withColumn("value", col("value") * (col("at") % 7))
    values_by_key = {}
    for key, _, value in df.dropna().collect():
        values_by_key.setdefault(key, []).append(value)
    actual_df = values_at_ranks(
        df, ["key"], "value", half=lambda n: n / 2, top=lambda n: n
    )
    assert to_multiset(actual_df) == to_multiset(
        (key, sorted(values)[math.ceil(len(values) / 2) - 1], max(values))
        for key, values in values_by_key.items()
    )


def test_update_keeps_unmatched_rows_and_writes_nulls(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string"
    )
    source_df = spark.createDataFrame(
        [(1, None), (3, "x"), (None, "y"), (None, "z")], target_df.schema
    )
    updated_df = update.update_from(
        target_df, source_df, ["k"], {"v": update.source("v")}
    )
    assert to_multiset(updated_df) == to_multiset(
        [(1, None), (1, None), (2, "b"), (None, "c")]
    )


def test_update_raises_on_duplicate_source_keys_and_unknown_columns(spark):
    target_df = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(SparkRuntimeException, match="several source rows"):
        update.update_from(
            target_df, target_df.union(target_df), ["k"], {"v": lit("b")}
        ).collect()
    with pytest.raises(ValueError, match="no column w"):
        update.update_from(target_df, target_df, ["k"], {"w": lit("b")})


def test_resolve_roots_follows_chains_and_returns_null_for_cycles(spark):
    edges = [(node, node + 1) for node in range(70)]
    edges += [(100, 100), (200, 201), (201, 202), (202, 200), (300, 200), (301, 300)]
    actual_df = graphs.resolve_roots(
        spark.createDataFrame(edges, "node int, parent int")
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, parent, *((70, 70 - node) if node < 70 else (None, None)))
        for node, parent in edges
    )


def test_connected_components_match_disjoint_set_union(spark):
    rng = Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(900, 960)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(400, 500)) for _ in range(160)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    actual_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = Random(7)
    texts = {
        "".join(rng.choices("ab\U0001f600", k=rng.randrange(14))) for _ in range(150)
    }
    texts |= {"a" * length for length in range(3, 12)}
    texts |= {
        f"the very same long holding company {number}" for number in range(0, 200, 7)
    }
    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)}
        for t in sorted(texts)
        if len(t) > 2
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*texts, *texts, None]], "text string"
    )
    assert to_multiset(find_similar_pairs(df, threshold)) == to_multiset(
        p for p in scored_pairs if p[2] >= threshold
    )


def test_absorption_probabilities_match_analytic_solution(spark):
    transitions = [
        ("a", "won", 0.5),
        ("a", "b", 0.01),
        ("a", "trap", 0.49),
        ("b", "a", 0.1),
    ]
    transitions += [("b", "lost", 0.9), ("lost", "won", 1.0), ("won", "lost", 1.0)]
    transitions += [("trap", "pit", 1.0), ("pit", "trap", 1.0)]
    transitions += [
        ("x", "y", 1.0),
        ("y", "x", 1 - 4e-9),
        ("y", "won", 1e-9),
        ("y", "nowhere", 3e-9),
    ]
    rare_state_probs = {f"rare{n}": 0.25 for n in range(3_000)}
    transitions += [(state, "x", 1.0) for state in rare_state_probs]
    transitions = spark.createDataFrame(
        transitions, "state string, next_state string, share double"
    )
    actual = dict(
        markov.absorption_probabilities(transitions, "won", ["lost"]).collect()
    )
    expected = {
        "won": 1,
        "a": 0.5 / 0.999,
        "b": 0.05 / 0.999,
        "x": 0.25,
        "y": 0.25,
        **rare_state_probs,
    }
    assert actual == pytest.approx(expected, abs=1e-12)
