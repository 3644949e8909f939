"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_with_ids,
    collect_sorted,
    uses_python_udf,
    read_sample_rows,
)
from tidemark.llm import queries
from tidemark.llm.personal_data import find_personal_data, mask_personal_data


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_texts(spark, texts) -> list[str]:
    return [
        row.text for row in collect_sorted(mask_personal_data(documents(spark, texts)))
    ]


def test_sample_spans_match_reference(spark, sample_dir):
    spans_df = queries.personal_data_spans(spark, sample_dir)
    assert not uses_python_udf(spans_df)
    for row, document in zip(
        collect_sorted(spans_df), read_sample_rows(sample_dir, "documents"), strict=True
    ):
        spans = reference_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert row[:6] == (document["doc_id"], *counts, digest)
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_spans_and_masks_match_reference_on_fuzzed_text(spark):
    parts = [
        "a",
        "_",
        "@",
        "b@c.d",
        ".",
        ".",
        "1.2",
        "255.",
        "256",
        "007",
        "0",
        "18",
        "+",
        "+49 ",
    ]
    parts += [
        " ",
        "-",
        "(",
        ")",
        "4111 1111 1111 1111",
        "000000",
        "😀",
        "\ufeff",
        "\n",
        "٣",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3_000)]
    rows = collect_sorted(find_personal_data(documents(spark, texts)))
    assert {span.kind for row in rows for span in row.spans} >= set(PII_PATTERNS)
    for row, masked_text in zip(rows, mask_texts(spark, texts)):
        spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in PII_PATTERNS
        ]
        assert spans == reference_spans(row.text)
        expected, cursor = "", 0
        for span in row.spans:
            if span.start >= cursor:
                expected += f"{row.text[cursor : span.start]}<{span.kind.upper()}>"
            cursor = max(cursor, span.end)
        assert masked_text == expected + row.text[cursor:]


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": "pay <IBAN> NOW",
        "GB82WEST12345698765432, GB83WEST12345698765432": "<IBAN>, GB83WEST12345698765432",
        "4111-1111-1111-1111, 4111-1111-1111-1112": "<CARD>, 4111-1111-1111-1112",
        "4111111111111111 5500000000000004": "<ADJOINED_CARD> <ADJOINED_CARD>",
        "SSN: 123-45-6789": "SSN: <SSN>",
        "SSN: 666-45-6789": None,
        "part 123-45-6789": None,
        "call (212) 555-0100": "call <NATIONAL_PHONE>",
        "order 212-555-0100": None,
        "+1 (212) 555-0100": "<PHONE>",
        'api_key = "0a1b2c3d4e5f60718293a4b5c6d7"': 'api_key = "<SECRET>"',
        "commit 0a1b2c3d4e5f60718293a4b5c6d7": None,
    }
    assert mask_texts(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]

    texts = ["server 10.0.0.1", "10.0.0.1", "version 10.0.0.1", "+1 (212) 555-0100"]
    rows = collect_sorted(find_personal_data(documents(spark, texts)))
    assert [[span.score for span in row.spans] for row in rows] == [
        [1.0],
        [0.7],
        [0.5],
        [0.7],
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.cd " * 30_000]
    assert mask_texts(spark, texts) == [*long_runs, "<EMAIL>", "é <EMAIL> " * 30_000]


def test_edge_case_rows_without_pii_are_unchanged(spark):
    df = create_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    )
    df = df.withColumn("spans", lit("clash"))
    assert mask_personal_data(df).collect() == df.collect()
    assert all(row.spans == [] for row in find_personal_data(df).collect())
    assert find_personal_data(df.limit(0)).collect() == []
