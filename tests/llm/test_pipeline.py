from collections import defaultdict

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, read_sample_rows
from tidemark.llm import queries
from tidemark.llm.vocabulary import resolve_tokenizer_path, unpack_ids


def decode_documents(pieces) -> dict:
    ids_by_doc = defaultdict(list)
    for row in sorted(pieces.collect(), key=lambda row: row.piece):
        ids_by_doc[row.doc_id] += unpack_ids(row.ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.fixture(scope="module")
def labelled(sample_dir) -> list[dict]:
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")
    }
    return [
        docs_by_id[row["doc_id"]] | row
        for row in read_sample_rows(sample_dir, "labels")
    ]


def test_pipeline_cleans_sample_corpus(spark, sample_dir, labelled):
    texts = decode_documents(corpus_pipeline.run(spark, sample_dir))
    assert len(set(texts.values())) == len(texts)
    assert not any("@" in text for text in texts.values())
    clean, toxic = (
        [r["doc_id"] in texts for r in labelled if r["toxic"] == y] for y in (0, 1)
    )
    assert sum(clean) > 0.8 * len(clean) and sum(toxic) < 0.15 * len(toxic)


def test_each_stage_drops_or_masks_expected_documents(
    spark, sample_dir, labelled, tmp_path
):
    english_docs = [
        row for row in labelled if row["lang"] == "en" and row["n_chars"] > 2_000
    ]
    toxic = next(row["text"] for row in english_docs if row["toxic"])
    first, second, *_ = (row["text"] for row in english_docs if not row["toxic"])
    # The email address is synthetic.
    texts = [
        toxic,
        None,
        "",
        "一二三四五",
        first,
        first + " and",
        second + " jo@mail.example",
    ]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        [*rows, rows[4], (None, first, "en", "src", 1)], DOCUMENTS_SCHEMA
    )
    docs = docs.withColumns(
        {name: lit(0) for name in ("score", "language", "spans", "ids")}
    )
    remaining_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes or name == "best_fit_packing"
        remaining_ids[name] = sorted(str(row.doc_id) for row in docs.collect())
    assert remaining_ids["toxicity"] == [*"1234456", "None"]
    assert remaining_ids["language_id"] == [*"4456", "None"]
    assert remaining_ids["minhash_near_dedup"] == remaining_ids["pii"] == [*"46"]
    assert decode_documents(docs)[6].endswith(" <EMAIL>")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
