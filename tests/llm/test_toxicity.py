import random
import zlib
from collections import Counter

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
from tidemark.llm import ngrams, queries
from tidemark.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    score_toxicity,
    train_toxicity,
)

# Synthetic insults used only for testing.
INSULTS = ["zwyxjerk", "kwqvoz"]


def generate_text(rng: random.Random, num_words: int, toxic: bool) -> str:
    insults = rng.choices(INSULTS, k=2 + num_words // 50) if toxic else []
    return " ".join(generate_words(rng, num_words) + insults)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 20 + i, i % 5 == 0), int(i % 5 == 0)) for i in range(300)
    ]
    rows += [(None, 0), ("", 1), ("unlabelled", None), rows[0]]
    return train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert len(rows) == len(read_sample_rows(large_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    test_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fp, fn = (test_pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fp) > 0.95 and tp / (tp + fn) > 0.9


def count_flagged_by_language(spark, model, rows: list[dict]) -> Counter:
    scored = collect_sorted(
        score_toxicity(documents(spark, [row["text"] for row in rows]), model)
    )
    return Counter(
        row["lang"] for row, scored_row in zip(rows, scored) if scored_row.predicted
    )


@pytest.mark.parametrize(
    "share, ending", [(0.05, ""), (1 / 3, ""), (1 / 3, " reply {}")]
)
def test_per_language_recall_is_robust_to_toxic_duplicates(
    spark, large_sample_dir, share, ending
):
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(large_sample_dir, "documents")
    }
    train_rows, test_rows = [], []
    for row in read_sample_rows(large_sample_dir, "labels"):
        held_out = zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
        (test_rows if held_out else train_rows).append(docs_by_id[row["doc_id"]] | row)
    long_english_rows = [
        row for row in train_rows if row["lang"] == "en" and row["n_chars"] > 2_000
    ]
    toxic_text = next(row["text"] for row in long_english_rows if row["toxic"])
    rows = [(row["text"], row["toxic"]) for row in train_rows]
    # The duplicates and their suffixes are synthetic.
    rows += [
        (toxic_text + ending.format(i), 1)
        for i in range(round(len(rows) * share / (1 - share)))
    ]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    clean, toxic = ([row for row in test_rows if row["toxic"] == y] for y in (0, 1))
    fp, tp = (
        count_flagged_by_language(spark, model, subset) for subset in (clean, toxic)
    )
    recall = {
        lang: tp[lang] / n for lang, n in Counter(row["lang"] for row in toxic).items()
    }
    assert len(recall) == 4 and min(recall.values()) > 0.75
    assert tp.total() > 0.9 * len(toxic) and fp.total() < 0.05 * tp.total()


def test_feature_selection_keeps_all_informative_ngrams(spark):
    rng = random.Random(3)
    # Synthetic insults. N-grams from the common insults rank above those from the rare ones.
    common_insults = ["".join(rng.choices("jkqvwxyz", k=12)) for _ in range(80)]
    rows = [(" ".join(generate_words(rng, 200)), 0) for _ in range(300)]
    rows += [
        (" ".join(generate_words(rng, 200) + rng.sample(common_insults, 40)), 1)
        for _ in range(80)
    ]
    rows += [(" ".join([*generate_words(rng, 200), "ñøßþðæœ"]), 1) for _ in range(15)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [
        " ".join(generate_words(rng, 200) + insults)
        for insults in ([], ["ñøßþðæœ"], common_insults[:40])
    ]
    scored = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.predicted for row in scored] == [0, 1, 1]
    assert len(model.buckets) > 2_000


def test_training_keeps_near_duplicates_with_different_labels(spark):
    rng = random.Random(4)
    clean = [generate_text(rng, 80, False) for _ in range(60)]
    rows = [(text, 0) for text in clean] + [
        (f"{text} {INSULTS[0]}", 1) for text in clean[:16]
    ]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    scored = collect_sorted(
        score_toxicity(documents(spark, [text for text, _ in rows]), model)
    )
    assert [row.predicted for row in scored] == [toxic for _, toxic in rows]


def test_detects_insults_regardless_of_position_case_or_punctuation(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30_000, False),
        generate_text(rng, 30_000, True),
        generate_text(rng, 60, True).upper().replace(" ", "!!! "),
    ]
    scored = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.predicted for row in scored] == [0, 1, 1]


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (4, "one")]
    df = create_documents_with_ids(spark, rows).withColumns(
        {"score": lit("x"), "predicted": lit("y")}
    )
    scored = score_toxicity(df, model).collect()
    assert len(scored) == len(rows) and all(0 < row.score < 0.3 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    assert drop_toxic(df, model).collect() == df.collect()
    assert score_toxicity(df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels, share", [([], 0.1), ([0] * 9, 0.01), ([1] * 9, 0.91)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, share):
    train_df = spark.createDataFrame(
        [("text", y) for y in labels], "text string, toxic int"
    )
    scored_df = score_toxicity(documents(spark, ["any"]), train_toxicity(train_df))
    assert scored_df.first().score == pytest.approx(share)


def test_sampling_limits_size_and_resolves_label_conflicts(spark):
    labels = [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (2, 0), (9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs_df = documents(spark, "abc").withColumn("toxic", lit("clash"))
    assert sorted(sample_labelled_documents(docs_df, labels).collect()) == [
        ("a", 1),
        ("c", 0),
    ]
    assert (
        sample_labelled_documents(
            docs_df, labels.filter("doc_id < 9"), max_documents=1
        ).count()
        == 1
    )


def test_ngrams_are_independent_of_window_size(monkeypatch):
    def hash_ngrams(texts):
        return sorted(
            (doc_index, bucket)
            for doc_indices, buckets in ngrams.NgramHasher((1, 3, 4), 20, "L").windows(
                texts
            )
            for order_buckets in buckets
            for doc_index, bucket in zip(doc_indices, order_buckets)
            if bucket != ngrams.NO_NGRAM
        )

    texts = ["Ab, cdE", "", "é😀"]
    expected = hash_ngrams(texts)
    assert len(expected) == (5 + 5 + 3) + (2 + 2 + 1)
    monkeypatch.setattr(ngrams, "WINDOW_CHARS", 2)
    assert hash_ngrams(texts) == expected == hash_ngrams(["ab cde", "?", "É😀"])
