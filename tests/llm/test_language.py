import random

import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words, read_sample_rows
from tidemark.llm import language, queries

LETTERS = {"de": "xyzkw", "en": "xyabc", "fr": "xyéèç"}


def generate_text(lang: str, num_words: int = 30, seed: int = 0) -> str:
    """Generate synthetic text from the test alphabet for ``lang``."""
    return " ".join(generate_words(random.Random(seed), num_words, LETTERS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on three languages that use x and y equally, making those letters ambiguous."""
    rows = [(generate_text(lang, 3_000), lang) for lang in LETTERS] + [
        (None, "en"),
        ("zzz", None),
    ]
    return language.train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def predict_languages(spark, model, rows):
    df = spark.createDataFrame(
        rows, "name string, text string, host string, declared string"
    )
    predictions = language.identify_languages(
        df, model, ["name"], host="host", declared="declared"
    )
    return {row.name: row for row in predictions.collect()}


def test_each_signal_resolves_ambiguous_text(spark, model):
    rows = [("", generate_text("en", seed=i), "big.com", None) for i in range(40)]
    rows += [
        ("", generate_text("fr", seed=i), "www.site.co.org", None) for i in range(20)
    ]
    rows += [("", generate_text("de", seed=i), "a.mixed.org", None) for i in range(20)]
    rows += [("", generate_text("en", seed=i), "b.mixed.org", None) for i in range(30)]
    rows += [
        ("nothing", "xy", None, None),
        ("markup", "xy", None, "DE"),
        ("suffix", "xy", "user@new.fr:8080", None),
        ("site", "xy", "new.site.co.org", None),
        ("host", "xy", "A.mixed.org", None),
        ("text", generate_text("fr"), "big.com", "en"),
        ("unknown markup", "xy", "big.com", "tlh"),
    ]
    predictions = predict_languages(spark, model, rows)
    assert {name: row.language for name, row in predictions.items() if name} == {
        "nothing": "en",
        "markup": "de",
        "suffix": "fr",
        "site": "fr",
        "host": "de",
        "text": "fr",
        "unknown markup": "en",
    }
    assert predictions["nothing"].confidence < 0.7 < predictions["markup"].confidence


def test_identifies_page_language_with_malformed_html(spark, model):
    french = f"<p>{generate_text('fr')}</p>"
    noise = f"<script>'</p>{generate_text('de', 99)}'</script><nav>{generate_text('de', 99)}</nav>"
    rows = [
        (
            1,
            "http://a.org/",
            f'<html xml:lang="FR-ca">{noise}{french}<!-- {generate_text("de", 99)}',
        ),
        (2, None, None),
        (3, "no address", "<html lang=de>"),
        (4, "http://a.org/", "<" * 50_000 + french * 2_000),
        (4, "http://a.org/", "русский текст " * 50),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumns({"text": lit(1), "host": lit(2), "language": lit(3)})
    predictions = language.identify_page_languages(pages, model).collect()
    assert len(predictions) == 5
    with_evidence = [row for row in predictions if row.page_id != 2]
    assert sorted(
        (r.page_id, r.language, r.declared_language) for r in with_evidence
    ) == [
        (1, "fr", "fr"),
        (3, "de", "de"),
        (4, "fr", None),
        (4, "und", None),
    ]
    assert language.identify_page_languages(pages.limit(0), model).collect() == []


def test_language_filter_preserves_accepted_rows_and_columns(spark, model):
    valid = [
        (1, generate_text("en"), "de", "s", 1),
        (None, generate_text("fr"), None, None, None),
    ] * 2
    invalid = [
        (1, text, "en", "s", 1) for text in (None, "", "123 ?!", "русский текст")
    ]
    df = spark.createDataFrame(
        [*valid, *invalid, (None, None, None, None, None)], DOCUMENTS_SCHEMA
    )
    df = df.withColumns({"content": lit(0), "language": lit(0)})
    filtered_df = language.filter_by_language(df, model)
    assert (
        filtered_df.columns == df.columns
        and [row[:5] for row in filtered_df.collect()] == valid
    )
    assert language.filter_by_language(df, model, ["fr"]).count() == 2


def test_untrained_model_predicts_undetermined(spark):
    model = language.train_language_model(spark.createDataFrame([], DOCUMENTS_SCHEMA))
    assert (
        predict_languages(spark, model, [("a", "text", "a.fr", "fr")])["a"].language
        == "und"
    )


def test_accuracy_on_held_out_documents_and_on_pages(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    model = language.train_language_model(docs.filter(~queries.is_held_out()))
    predictions = language.identify_languages(
        docs.filter(queries.is_held_out()), model, ["lang"]
    )
    assert predictions.agg(avg(expr("int(lang = language)"))).first()[0] > 0.96

    pages = queries.page_languages(spark, sample_dir).collect()
    assert len(pages) == len(read_sample_rows(sample_dir, "pages"))
    text_only_matches = sum(row.text_language == row.declared_language for row in pages)
    combined_matches = sum(row.language == row.declared_language for row in pages)
    assert combined_matches >= text_only_matches > 0.95 * len(pages)
