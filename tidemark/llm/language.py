"""Bayesian language identification from a page's host, text and declared language.

    posterior = host prior * text likelihood * declared language likelihood

The prior is hierarchical. The corpus-wide language distribution is weighted by the top-level
domain, then updated with texts from the site's other hosts, then with the host's other texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    equal_null,
    greatest,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    substring_index,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tidemark.llm.addresses import ascii_lower, url_host
from tidemark.llm.ngrams import NO_NGRAM, NgramHasher
from tidemark.llm.texts import (
    TextsToValues,
    limit_arrow_batch_size,
    map_texts,
    iter_batch_slices,
    sanitize_text,
)
from tidemark.operators.skew import broadcast_if_small, salted_join
from tidemark.sources.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 17
# Caps the model at 128 MB. Exceeding it raises an error rather than dropping labels.
MAX_LANGUAGES = 256
# Fraction of a text's n-grams assumed to come from names, quotes and noise.
FOREIGN_SHARE = 0.05
# Likelihood ratios in favour of the declared language and the country-code TLD's language.
DECLARED_ODDS = 50.0
SUFFIX_ODDS = 10.0
# Pseudo-count: each level of the hierarchy weights its parent's prior as this many texts.
PRIOR_TEXTS = 10.0
# Number of letters from menus and advertisements left in a typical page's visible text.
PAGE_BOILERPLATE_LETTERS = 50

# Country-code TLDs with one dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_NON_CONTENT_PATTERN = (
    r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_REGISTERED_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log odds per n-gram bucket and language, relative to an unknown-language baseline."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``(text, lang)`` rows, ignoring unlabelled rows."""
    examples = examples.filter(col("lang") != UNDETERMINED)
    labels = examples.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    languages = tuple(row.lang for row in labels.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    if languages:
        limit_arrow_batch_size(examples.sparkSession)
        label = array_position(lit(list(languages)), col("lang")) - 1
        sparse_counts = (
            examples.select(sanitize_text("text").alias("text"), label.alias("label"))
            .mapInArrow(partial(_count_ngrams, len(languages)), "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.put(sparse_counts["cell"].to_numpy(), sparse_counts["count"].to_numpy())
    counts *= len(counts) / counts.sum(axis=0, dtype=np.float64).clip(min=1)
    log_odds = np.log((1 - FOREIGN_SHARE) * counts + FOREIGN_SHARE)
    log_odds[NO_NGRAM] = 0
    return LanguageModel(languages, log_odds)


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keep_columns: Sequence[Column | str],
    text: Column | str = "text",
    host: Column | str | None = None,
    declared: Column | str | None = None,
    boilerplate_letters: int = 0,
) -> DataFrame:
    """Return ``keep_columns`` plus ``language``, ``confidence`` and ``text_language`` for each row.

    ``text_language`` is predicted from the full text alone. Text that is null, has no letters or
    matches no known language is evidence for ``und``. Text not much longer than
    ``boilerplate_letters`` is down-weighted. A host or declared language that is null or indicates
    no known language adds no evidence. Duplicate rows are each counted and returned. Ties go to
    the language that sorts first.
    """
    labels = lit([*model.languages, UNDETERMINED])
    width = len(model.languages) + 1
    host, declared = (
        lit("") if column is None else column for column in (host, declared)
    )
    host = regexp_replace(ascii_lower(host), r"\A[^@]*+@|:[0-9]*+\z", "")
    create_scorer = partial(_text_likelihoods, model, boilerplate_letters)
    evidence = materialize(
        df.select(
            struct(*keep_columns).alias("kept"),
            nullif(host, lit("")).alias("host"),
            ascii_lower(declared).alias("declared"),
            map_texts(text, create_scorer, "array<double>").alias("text"),
        )
    )
    scored_df = _with_priors(evidence, labels, width).withColumn(
        "weights",
        _boost_language_weight(
            zip_with("prior", "text", lambda a, b: a * b),
            labels,
            "declared",
            DECLARED_ODDS,
        ),
    )
    predictions = {
        "language": _most_likely_language(labels, "weights"),
        "confidence": array_max("weights") / _array_sum("weights"),
        "text_language": _most_likely_language(labels, "text"),
    }
    passthrough_names = [
        name
        for name in evidence.schema["kept"].dataType.names
        if name.lower() not in predictions
    ]
    return scored_df.select(
        *[col("kept")[name].alias(name) for name in passthrough_names],
        *[prediction.alias(name) for name, prediction in predictions.items()],
    )


def identify_page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Run ``identify_languages`` on ``(page_id, url, html)`` rows."""
    host = url_host("url")
    declared = declared_language("html")
    keep_columns = ["page_id", host.alias("host"), declared.alias("declared_language")]
    return identify_languages(
        pages,
        model,
        keep_columns,
        extract_visible_text("html"),
        host,
        declared,
        PAGE_BOILERPLATE_LETTERS,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to all of the model's languages. Documents have no markup or URL, so
    ``source`` is used as the host; ``lang`` is ignored. Rows are returned unchanged and are matched
    on id, source and text, so ids may be null or duplicated.
    """
    content_hash = xxhash64(documents["source"], lit(0), documents["text"])
    predictions = identify_languages(
        documents, model, ["doc_id", content_hash.alias("content")], host="source"
    )
    is_allowed = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected_df = materialize(
        predictions.filter(~is_allowed | (col("confidence") < min_confidence)).select(
            "doc_id", "content"
        )
    )
    join_condition = documents["doc_id"].eqNullSafe(rejected_df["doc_id"]) & (
        content_hash == rejected_df["content"]
    )
    return documents.join(broadcast_if_small(rejected_df), join_condition, "left_anti")


def declared_language(html: Column | str) -> Column:
    """Extract the primary language subtag declared on the ``html`` element, or null if absent."""
    return nullif(ascii_lower(regexp_extract(html, _HTML_LANG_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, entities, comments, scripts, styles and navigation from a page."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def _with_priors(evidence: DataFrame, labels: Column, width: int) -> DataFrame:
    """Add a leave-one-out ``prior`` to each row, without double-counting texts across levels."""

    def sum_elementwise(column: str) -> Column:
        return array(*[coalesce(F.sum(col(column)[i]), lit(0.0)) for i in range(width)])

    def update_prior(prior: Column | str, counts: str, excluded_counts: str) -> Column:
        other_counts = zip_with(
            counts, excluded_counts, lambda a, b: greatest(a - b, lit(0.0))
        )
        return _normalize(
            zip_with(other_counts, prior, lambda a, b: a + PRIOR_TEXTS * b)
        )

    corpus_counts = (
        np.array(evidence.agg(sum_elementwise("text")).first()[0]) + PRIOR_TEXTS / width
    )
    corpus_prior = lit((corpus_counts / corpus_counts.sum()).tolist())
    site = coalesce(regexp_substr("host", lit(_REGISTERED_DOMAIN_PATTERN)), "host")
    hosts = materialize(
        evidence.filter(isnotnull("host"))
        .groupBy("host")
        .agg(sum_elementwise("text").alias("on_host"))
        .withColumn("site", site)
    )
    sites = hosts.groupBy("site").agg(sum_elementwise("on_host").alias("on_site"))
    tld_prior = _normalize(
        _boost_language_weight(
            corpus_prior, labels, _suffix_language("host"), SUFFIX_ODDS
        )
    )
    hosts = salted_join(hosts, sites, ["site"]).select(
        "host",
        "on_host",
        update_prior(tld_prior, "on_site", "on_host").alias("by_site"),
    )
    prior = coalesce(update_prior("by_site", "on_host", "text"), corpus_prior)
    return salted_join(evidence, hosts, ["host"], "left").withColumn("prior", prior)


def _suffix_language(host: str) -> Column:
    pairs = [
        (tld, lang) for lang, tlds in COUNTRY_SUFFIXES.items() for tld in tlds.split()
    ]
    language_by_tld = create_map(*[lit(value) for pair in pairs for value in pair])
    return try_element_at(language_by_tld, substring_index(host, ".", -1))


def _boost_language_weight(
    weights: Column, labels: Column, language: Column | str, odds: float
) -> Column:
    return zip_with(
        weights,
        labels,
        lambda w, label: when(equal_null(label, language), w * odds).otherwise(w),
    )


def _array_sum(weights: Column | str) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def _normalize(weights: Column) -> Column:
    return zip_with(
        weights,
        array_repeat(_array_sum(weights), size(weights)),
        lambda weight, total: weight / total,
    )


def _most_likely_language(labels: Column, weights: str) -> Column:
    return element_at(labels, array_position(weights, array_max(weights)).cast("int"))


def _hasher() -> NgramHasher:
    return NgramHasher(NGRAM_SIZES, BUCKET_BITS, "LM")


def _count_ngrams(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = _hasher()
    counts = np.zeros((1 << BUCKET_BITS, width), np.int64)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            labels = batch["label"][batch_slice].to_numpy()
            for text_idx, buckets in hasher.windows(
                batch["text"][batch_slice].to_pylist()
            ):
                np.add.at(
                    counts.reshape(-1), (buckets * width + labels[text_idx]).ravel(), 1
                )
    counts[NO_NGRAM] = 0
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "count": counts.take(nonzero_idx)})


def _text_likelihoods(model: LanguageModel, boilerplate_letters: int) -> TextsToValues:
    """Build a scorer that returns each text's normalised likelihoods over all languages and ``und``."""
    hasher = _hasher()
    width = len(model.languages) + 1

    def compute_likelihoods(texts: list[str]) -> pa.Array:
        scores = np.zeros((len(texts), width))
        letter_counts = np.zeros(len(texts))
        for text_idx, buckets in hasher.windows(texts):
            starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            log_odds = sum(
                model.log_odds.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            scores[text_idx[starts], :-1] += np.add.reduceat(
                log_odds, starts, dtype=np.float64
            )
            letter_counts[text_idx[starts]] += np.add.reduceat(
                buckets[0] != NO_NGRAM, starts
            )
        # Every n-gram size covers the same letters, so average their log odds to avoid overcounting.
        likelihoods = np.exp(
            (scores - scores.max(axis=1, keepdims=True)) / len(NGRAM_SIZES)
        )
        likelihoods[letter_counts == 0, :-1] = 0
        if boilerplate_letters:
            likelihoods += np.exp(-letter_counts / boilerplate_letters)[:, None]
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * width, likelihoods.ravel()
        )

    return compute_likelihoods
