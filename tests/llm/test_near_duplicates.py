import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_with_ids,
    collect_sorted,
    generate_words,
    read_sample_rows,
)
from tidemark.llm import minhash, near_duplicates, queries
from tidemark.llm.linking import link_within_groups
from tidemark.llm.minhash import MinHash
from tidemark.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_components(texts: list[str], shingle_size: int) -> list[tuple]:
    shingles, labels = [shingle_set(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 100 * min_size >= 80 * max_size and labels[a] != labels[b]:
            if 100 * len(shingles[a] & shingles[b]) >= 80 * len(
                shingles[a] | shingles[b]
            ):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [(i, len(shingles[i]), labels[i]) for i in range(len(texts))]


def generate_near_duplicate_clusters() -> list[str]:
    """Generate star, chain and shared-prefix clusters with pairs above and below the threshold."""
    rng, texts = random.Random(6), []

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = generate_words(rng, 1)[0]
        return words

    for num_edits, include_base in ((1, True), (2, True), (2, False), (3, False)):
        base = generate_words(rng, 110)
        texts += [base] * include_base + [
            replace_random_words(base, num_edits) for _ in range(40)
        ]
    texts.append(generate_words(rng, 110))
    for _ in range(60):
        texts.append(replace_random_words(texts[-1], 2))
    prefix = generate_words(rng, 80)
    texts += [prefix + generate_words(rng, rng.randint(1, 40)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    actual = collect_sorted(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == [
        (*row, row[0] == row[2]) for row in brute_force_components(texts, 4)
    ]


def test_small_block_sizes_match_brute_force(spark, monkeypatch, tiny_limits):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr("tidemark.operators.skew.BROADCAST_ROWS", 0)
    boundary_texts = [
        "a b c d e f g h",
        "A\tb  c d e f g h\ni",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    texts = [
        *generate_near_duplicate_clusters(),
        *boundary_texts,
        "É x",
        "é x",
        "é\u00a0x",
        "é X",
        *EDGE_CASE_TEXTS * 2,
    ]
    assert collect_sorted(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_components(texts, 5)


def test_shared_template_does_not_cause_false_positives(spark):
    template = generate_words(random.Random(8), 160)
    texts = [
        " ".join(template + [f"{row}-{n}" for n in range(25)]) for row in range(5_000)
    ]
    components_df = find_near_duplicates(
        documents(spark, [*texts, texts[7] + " again"])
    )
    assert components_df.filter("doc_id != component_id").collect() == [(5_000, 182, 7)]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text, other = (" ".join(generate_words(random.Random(seed), 99)) for seed in (1, 2))
    retained = [
        (2, text),
        (2, "same id"),
        (None, "no id"),
        (7, None),
        (7, None),
        (8, ""),
        (9, "alone"),
    ]
    duplicates = [(2, text), (3, text + " more"), (None, text), (None, "no id")]
    df = create_documents_with_ids(
        spark, [*duplicates, *retained, (None, other), (None, other + " more")]
    )
    df = df.withColumns(
        {name: lit(0) for name in ("text_hash", "leads", "node", "sketch")}
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    rows = [
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduped_df.collect()
    ]
    assert Counter(rows) == Counter([*retained, (None, other)])
    assert drop_near_duplicates(df.limit(0)).collect() == []


def test_group_matching_its_anchor_needs_no_second_pass(spark):
    members = spark.range(5_000).selectExpr(
        "0L group", "id node", "1 weight", "id = 77 support"
    )
    links = link_within_groups(
        members, [], lambda _: lambda row, candidates: candidates >= 0, 100
    )
    assert links.labels.groupBy("label").count().collect() == [(77, 4_999)]
    assert links.bridges.isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    hasher = MinHash(shingle_words=1, bits=bits)
    rng = random.Random(bits)
    for num_shared in (0, 50, 90):
        estimates = []
        for _ in range(100):
            words = [str(rng.random()) for _ in range(200 - num_shared)]
            sketches = hasher.sketch(
                [" ".join(words[:100]), " ".join(words[-100:])]
            ).to_pylist()
            a, b = (
                np.frombuffer(sketch["signature"], np.uint64) for sketch in sketches
            )
            assert a.nbytes * 8 == bits * hasher.permutations
            estimates.append(hasher.estimate(a, b))
        assert np.mean(estimates) == pytest.approx(
            num_shared / (200 - num_shared), abs=0.02
        )
    assert min(estimates) > hasher.least_estimate()


def test_long_texts_are_chunked_at_word_boundaries(monkeypatch):
    text = " ".join(generate_words(random.Random(7), 300))
    expected = MinHash().shingles(text)
    monkeypatch.setattr(minhash, "_BYTES_AT_ONCE", 10)
    assert np.array_equal(MinHash().shingles(text), expected)
