"""Toxicity scoring with a linear model over character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), using logistic regression. Each feature
is the square root of an n-gram's density, so length alone does not increase a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.ngrams import NO_NGRAM, NgramHasher
from tidemark.llm.texts import (
    TextsToValues,
    limit_arrow_batch_size,
    map_texts,
    iter_batch_slices,
    sanitize_text,
)
from tidemark.operators.skew import broadcast_if_small
from tidemark.sources.scratch import materialize, releasing_scratch

THRESHOLD = 0.3

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 22
# Cap on an n-gram's count per text, so one repetitive text cannot dominate feature selection.
REPEATS = 6
# G-test critical value for p = 1e-5 (one false positive per 100,000 independent n-grams).
SIGNIFICANCE = 19.5
# Smoothing pseudocount per n-gram, split between the classes in proportion to their total counts.
PRIOR_COUNT = 10.0
# Added to the text length to smooth densities, which are measured per 1,000 characters.
PRIOR_CHARS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram buckets, their log-count ratios, and the linear model's parameters."""

    buckets: tuple[int, ...]
    ratios: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return ``(text, toxic)`` for all labelled documents, or ``max_documents`` sampled by id hash.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic.
    The labels are broadcast when small enough, to avoid shuffling the corpus.
    """
    doc_labels = (
        labels.where(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    if max_documents is not None:
        doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    texts = documents.select("doc_id", "text")
    return texts.join(broadcast_if_small(materialize(doc_labels)), "doc_id").select(
        "text", "toxic"
    )


def train_toxicity(examples: DataFrame, *, penalty: float = 1.0) -> ToxicityModel:
    """Fit the model to ``(text, toxic)`` rows using all statistically significant n-grams.

    Unlabelled rows are ignored, and exact and near duplicates with the same label count once. If
    no n-gram is significant (e.g. single-class or empty input), the model predicts the fraction of
    toxic examples for every text, smoothed towards a prior of 0.1 with the weight of one row.
    """
    examples = examples.where(isnotnull("toxic")).select(
        sanitize_text("text").alias("text"),
        col("toxic").cast("boolean").cast("int").alias("label"),
    )
    limit_arrow_batch_size(examples.sparkSession)
    with releasing_scratch():
        examples = materialize(
            examples.withColumn("doc_id", monotonically_increasing_id())
        )
        deduplicated = _deduplicate_examples(examples)
        buckets, ratios = _select_significant_ngrams(deduplicated)
        if not buckets:
            num_rows = examples.count()
            num_toxic = num_rows * (deduplicated.agg(avg("label")).first()[0] or 0)
            return ToxicityModel(
                (),
                (),
                (),
                float(np.log((num_toxic + 0.1) / (num_rows - num_toxic + 0.9))),
            )
        schema = StructType().add("features", VectorUDT()).add("label", "integer")
        vectors = materialize(
            deduplicated.mapInArrow(
                partial(_vectorize_batches, buckets, ratios), schema
            )
        )
        # Standardizing the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=penalty / vectors.count(),
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        lr_model = estimator.fit(vectors)
    weights = tuple(lr_model.coefficients.toArray().tolist())
    return ToxicityModel(buckets, ratios, weights, lr_model.intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Each row is scored independently on its full text, without a shuffle. Null or empty text scores
    the same as text with no known n-grams. Existing columns with the same names are replaced.
    """
    scored = documents.withColumn("score", toxicity("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows whose text scores below the threshold, leaving their columns unchanged."""
    return documents.where(toxicity("text", model) < threshold)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic."""

    def make_scorer() -> TextsToValues:
        extractor = _FeatureExtractor(model.buckets, model.ratios)
        weights = np.array(model.weights)

        def score(texts: list[str]) -> pa.Array:
            rows, columns, values = extractor(texts)
            logits = (
                np.bincount(rows, values * weights[columns], len(texts)) + model.bias
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return score

    return map_texts(text, make_scorer, "double")


def _hasher() -> NgramHasher:
    return NgramHasher(NGRAM_SIZES, BUCKET_BITS, "LMN")


class _FeatureExtractor:
    """Converts each text to a sparse row of scaled n-gram densities."""

    def __init__(self, buckets: tuple[int, ...], ratios: tuple[float, ...]):
        self._hasher = _hasher()
        self._ratios = np.array(ratios)
        self._columns = np.full(1 << BUCKET_BITS, -1, np.int32)
        self._columns[list(buckets)] = np.arange(len(buckets))
        self._chosen = self._columns >= 0

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features as COO ``(rows, columns, values)``, sorted by row and column."""
        keys, counts = map(np.concatenate, zip(*self._counted_cells(texts)))
        rows = keys >> BUCKET_BITS
        columns = keys & (1 << BUCKET_BITS) - 1
        length_norms = (np.array([len(text) for text in texts]) + PRIOR_CHARS) / 1_000
        return (
            rows,
            columns,
            np.sqrt(counts / length_norms[rows]) * self._ratios[columns],
        )

    def _counted_cells(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, counts = np.empty(0, np.int64), np.empty(0)
        for text_indices, buckets in self._hasher.windows(texts):
            hits = np.flatnonzero(self._chosen.take(buckets))
            new_keys = (
                text_indices[hits % len(text_indices)] << BUCKET_BITS
                | self._columns[buckets.take(hits)]
            )
            keys, inverse = np.unique(np.r_[keys, new_keys], return_inverse=True)
            counts = np.bincount(inverse, np.r_[counts, np.ones(len(new_keys))])
            # The last text may continue in the next window, so carry its counts over.
            if num_complete := keys.searchsorted(text_indices[-1] << BUCKET_BITS):
                yield keys[:num_complete], counts[:num_complete]
                keys = keys[num_complete:]
                counts = counts[num_complete:]
        yield keys, counts


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group and label. Texts with no words form one group.

    Duplicates are not independent samples: counting them all would make their ordinary n-grams
    look significant and rare insults look like noise. The example with the lowest text hash is
    kept, so the result does not depend on how row ids were assigned.
    """
    group = when(col("n_shingles") > 0, col("component_id")).alias("group")
    representative_ids = materialize(
        examples.select("doc_id", "label", xxhash64("text").alias("text_hash"))
        .join(find_near_duplicates(examples).select("doc_id", group), "doc_id")
        .groupBy("group", "label")
        .agg(min_by("doc_id", "text_hash").alias("doc_id"))
        .select("doc_id")
    )
    return examples.join(
        broadcast_if_small(representative_ids), "doc_id", "left_semi"
    ).select("text", "label")


def _select_significant_ngrams(examples: DataFrame) -> tuple[tuple, tuple]:
    """Return the buckets whose counts differ significantly by class (G-test) and their ratios."""
    counts = materialize(
        examples.mapInArrow(_count_ngrams, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return (), ()
    toxic_share = total_toxic / (total_clean + total_toxic)
    class_shares = {"clean": 1 - toxic_share, "toxic": toxic_share}
    bucket_total = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        col(name) * log(greatest(name, lit(1)) / (bucket_total * share))
        for name, share in class_shares.items()
    )
    log_clean, log_toxic = (
        log(col(name) / share + PRIOR_COUNT) for name, share in class_shares.items()
    )
    significant = counts.where(g_statistic >= SIGNIFICANCE).withColumn(
        "ratio", log_toxic - log_clean
    )
    ratio_table = significant.select("bucket", "ratio").toArrow().sort_by("bucket")
    return tuple(ratio_table["bucket"].to_pylist()), tuple(
        ratio_table["ratio"].to_pylist()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _hasher()
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            labels = batch["label"][batch_slice].to_numpy()
            for text_indices, buckets in hasher.windows(
                batch["text"][batch_slice].to_pylist()
            ):
                keys, key_counts = np.unique(
                    text_indices << BUCKET_BITS | buckets, return_counts=True
                )
                text_index = keys >> BUCKET_BITS
                bucket = keys & (1 << BUCKET_BITS) - 1
                keys = labels[text_index] << BUCKET_BITS | bucket
                np.add.at(
                    counts.reshape(-1),
                    keys,
                    key_counts.clip(max=REPEATS).astype(np.int32),
                )
    counts[:, NO_NGRAM] = 0
    observed = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": observed, "clean": counts[0, observed], "toxic": counts[1, observed]}
    )


def _vectorize_batches(
    buckets: tuple[int, ...],
    ratios: tuple[float, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert the examples to MLlib sparse vectors, built directly as Arrow columns."""
    extractor = _FeatureExtractor(buckets, ratios)
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            texts = batch["text"][batch_slice].to_pylist()
            rows, columns, values = extractor(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            field_arrays = [
                np.zeros(len(texts), np.int8),
                np.full(len(texts), len(buckets), np.int32),
                pa.ListArray.from_arrays(
                    offsets, columns.astype(np.int32), fields[2].type
                ),
                pa.ListArray.from_arrays(offsets, values, fields[3].type),
            ]
            vectors = pa.StructArray.from_arrays(field_arrays, fields=fields)
            yield pa.record_batch(
                {"features": vectors, "label": batch["label"][batch_slice]}
            )
