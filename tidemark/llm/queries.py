"""Queries that run each operator on its full input table with production settings.

Every query takes a SparkSession and a directory of ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tidemark.llm import (
    byte_bpe,
    exact_search,
    graph_search,
    language,
    packing,
    toxicity,
)
from tidemark.llm.minhash import MinHash
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tidemark.llm.vocabulary import resolve_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
NEIGHBOURS = 20
QUERY_EVERY = 20
QUANTIZATION_SCALE = 64

SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Gambling, adult content, drug spam, advertising and executables.
BLOCKED_PATTERNS = (
    "^bets^",
    "^casino^",
    "^poker^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap*pills^",
    "^viagra^",
    "^spam^",
    "||ads^",
    "/banner/*.gif",
    ".exe|",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% test split, whose labels are not used in training."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    documents = read_corpus_table(spark, data_dir, "documents")
    return toxicity.train_toxicity(
        toxicity.sample_labelled_documents(documents, labels)
    )


def corpus_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the n-gram language identification model on the documents' language labels."""
    return language.train_language_model(
        read_corpus_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, corpus_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        documents, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence limit."""
    documents = read_corpus_table(spark, data_dir, "documents")
    with_counts = count_tokens(
        documents, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > packing.MAX_SEQUENCE_LENGTH).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours of every 20th vector by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id",
        exact_search.quantize("embedding", QUANTIZATION_SCALE).alias("embedding"),
    )
    return exact_search.exact_top_k(_select_query_vectors(vectors), vectors, NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the site rule or pattern that determined it."""
    sites = _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = _create_literal_df(
        spark, [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(
        pages, compile_site_rules(sites).union(compile_pattern_rules(patterns))
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup, URL suffix and host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return language.identify_page_languages(
        pages, corpus_language_model(spark, data_dir)
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    encoded = byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), ranks_path
    )
    return byte_bpe.decode_ids(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the ones to keep."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, MinHash(shingle_words=4))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the top 20 neighbours of every 20th vector by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = graph_search.build_index(vectors)
    return graph_search.search_index(index, _select_query_vectors(vectors), NEIGHBOURS)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_EVERY == 0)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = [struct(*[lit(v).alias(n) for v, n in zip(row, columns)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))
