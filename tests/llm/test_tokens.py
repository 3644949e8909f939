import hashlib
from base64 import b64decode
from pathlib import Path

import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_texts,
    documents,
    create_documents_with_ids,
    collect_sorted,
    read_sample_rows,
)
from tidemark.llm import byte_bpe, queries, vocabulary
from tidemark.llm.token_counts import (
    JsonTokenizer,
    SentencePieceTokenizer,
    count_tokens,
    encode_in_chunks,
)
from tidemark.llm.vocabulary import (
    pack_ids,
    read_vocabulary,
    resolve_tokenizer_path,
    unpack_ids,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def by_tiktoken(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_WORDS", 2_000)
    monkeypatch.setattr(vocabulary, "SEGMENT_CHARS", 300)
    tokenizer = vocabulary.load_tokenizer(read_vocabulary(resolve_tokenizer_path(name)))
    encode = vocabulary.TextEncoder(tokenizer)
    reference_encode = load_reference_encoder(name)
    batches = [
        generate_edge_case_texts(3_000, 25),
        generate_edge_case_texts(3_000, 4),
        generate_edge_case_texts(20, 2_000),
    ]
    for texts in ([], [""], *batches):
        assert list(map(unpack_ids, encode(texts))) == list(
            map(reference_encode, texts)
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("chunk, overlap", [(1, 1), (17, 3), (60, 45)])
def test_chunked_encoding_matches_full_text_encoding(name, chunk, overlap):
    tokenizer_cls = SentencePieceTokenizer if name.endswith(".model") else JsonTokenizer
    tokenizer = tokenizer_cls(read_vocabulary(resolve_tokenizer_path(name)))
    reference_encode = load_reference_encoder(name)
    adversarial_texts = ["ab" * 500 + " c" * 99, " " * 700 + "a" + "\n" * 700]
    adversarial_texts += ["   <|endoftext|>" * 40, "'ll" * 200]
    for text in adversarial_texts + generate_edge_case_texts(150, 300):
        encoded_chunks = encode_in_chunks(tokenizer, text, chunk, overlap)
        assert [token for ids in encoded_chunks for token in ids] == reference_encode(
            text
        )


def test_overlap_grows_only_without_a_word_boundary():
    tokenizer = JsonTokenizer(
        read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    )
    sizes = []
    original_chunk = tokenizer.chunk
    tokenizer.chunk = lambda text, start, end: sizes.append(
        end - start
    ) or original_chunk(text, start, end)
    list(
        encode_in_chunks(
            tokenizer, "word " * 500 + "x" * 3_000 + " word" * 2_000, 200, 50
        )
    )
    assert sizes[0] == sizes[-1] == 250 and 3_000 < max(sizes) < 7_000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_on_edge_cases(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a <|endoftext|>"), (4, "one")]
    df = create_documents_with_ids(spark, rows).withColumns(
        {"n_tokens": lit("x"), "n_bytes": lit("y")}
    )
    actual = count_tokens(df, resolve_tokenizer_path(name)).collect()
    reference_encode = load_reference_encoder(name)
    assert [(row.n_bytes, row.n_tokens) for row in actual] == [
        (len((text or "").encode()), len(reference_encode(text or "")))
        for _, text in rows
    ]
    assert max(row.n_chunks for row in actual) > 4
    assert count_tokens(df.limit(0), resolve_tokenizer_path(name)).collect() == []


def test_token_counts_match_reference_on_sample(spark, sample_dir):
    reference_encode = load_reference_encoder(queries.TOKENIZER)
    assert [
        row[:4] for row in collect_sorted(queries.token_counts(spark, sample_dir))
    ] == [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row in read_sample_rows(sample_dir, "documents")
        for count in [len(reference_encode(row["text"]))]
    ]


@pytest.mark.parametrize("size", [1, 5, 30])
def test_segmentation_preserves_pretokenization(size):
    pattern = byte_bpe.SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}")
    split = regex.compile(pattern.replace(r"\S", r"\P{White_Space}")).findall
    for text in generate_edge_case_texts(500, 60):
        segments = list(byte_bpe.split_at_safe_boundaries(text, size))
        assert [match for segment in segments for match in split(segment)] == split(
            text
        )


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks_path, by_tiktoken):
    texts = [*EDGE_CASE_TEXTS, *generate_edge_case_texts(300, 60), "one"]
    df = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(2)})
    encoded_df = byte_bpe.encode_texts(df, ranks_path, segment_chars=9)
    for row in byte_bpe.decode_ids(encoded_df, ranks_path).collect():
        ids = by_tiktoken(row.text or "")
        assert (unpack_ids(row.ids), row.n_tokens) == (ids, len(ids))
        assert row.decoded == (row.text or "").encode()
    assert byte_bpe.decode_ids(encoded_df.limit(0), ranks_path).collect() == []


def test_round_trips_whitespace_run_exceeding_regex_limit(ranks_path):
    codec = byte_bpe.ByteCodec(read_vocabulary(ranks_path))
    text = "a" + " " * 1_500_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decoding_returns_raw_bytes_or_null(spark, ranks_path, by_tiktoken):
    partial_ids = pack_ids(by_tiktoken("𝒳")[:1])
    df = spark.createDataFrame(
        [(partial_ids,), (None,), (b"abc",), (pack_ids([10**9]),)], "ids binary"
    )
    first, *others = [
        row.decoded for row in byte_bpe.decode_ids(df, ranks_path).collect()
    ]
    assert (
        "𝒳".encode().startswith(first) and 0 < len(first) < 4 and others == [None] * 3
    )


def test_invalid_utf8_bytes_are_replaced(spark, ranks_path):
    # The input is deliberately invalid UTF-8.
    df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    decoded_df = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks_path), ranks_path)
    assert decoded_df.select("decoded").first().decoded == "a\ufffdb".encode()


def test_bpe_round_trips_sample_documents(spark, sample_dir, by_tiktoken):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    assert collect_sorted(queries.bpe_round_trips(spark, sample_dir)) == [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(pack_ids(ids)),
            sha256_hex(row["text"].encode()),
        )
        for row in read_sample_rows(sample_dir, "documents")
        for ids in [by_tiktoken(row["text"])]
    ]
