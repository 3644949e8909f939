"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of tables used to
train the stage's model. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tidemark.llm import queries
from tidemark.llm.language import filter_by_language
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import tokenize_and_split, pack_pieces
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.toxicity import drop_toxic
from tidemark.llm.vocabulary import resolve_tokenizer_path
from tidemark.session import build_session
from tidemark.sources.scratch import new_scratch_location, releasing_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3. Null text is scored as an empty string."""
    return drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents unlikely to be in a known language, such as those without letters."""
    return filter_by_language(docs, queries.corpus_language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs and position in a 1,024-token sequence."""
    chunks = tokenize_and_split(docs, resolve_tokenizer_path(queries.TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", mask_private_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage writes Parquet to a new subdirectory of ``output``, which the next stage reads as
    its input. ``output`` defaults to a scratch location in the cluster's shared directory.
    """
    output = output or new_scratch_location(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    given = parser.parse_args()
    print(
        f"{run(build_session('tidemark corpus'), given.source, given.output).count()} pieces"
    )
