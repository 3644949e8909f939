"""Exact similarity self-join of texts, using the Jaccard similarity of character trigrams.

When each text's trigrams are sorted by ascending frequency, similar texts share one in their prefix
(prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Texts are bucketed by that first shared trigram. Oversized buckets are split by the second shared
trigram, then the third, and so on, before comparison. Splitting never drops a matching pair.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from tidemark.sources.scratch import materialize

BUCKET_ROWS = 500
# Buckets that are still oversized at this depth are tiled to spread comparisons across tasks.
MAX_DEPTH = 4
_BITMAP_COLUMNS = ("bits0", "bits1")


def pieces(text: Column) -> Column:
    """Return the distinct trigrams (substrings of three code points) in the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...)).")))


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for all ``text`` pairs at or above the threshold.

    Texts shorter than three code points have no trigrams and are excluded; ``text_a < text_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold))
    texts = texts.filter(length("text") >= 3).select("text").distinct()
    texts = materialize(texts.withColumn("id", monotonically_increasing_id()))
    pairs = _find_candidate_pairs(
        _buckets(materialize(_build_ngram_prefixes(texts, min_similarity))),
        min_similarity,
    )
    for side in ("a", "b"):
        side_texts = texts.select(
            col("id").alias(side), col("text").alias(f"text_{side}")
        )
        pairs = pairs.join(side_texts, side)
    intersection_size = size(array_intersect("a", "b"))
    union_size = size(array_union("a", "b"))
    return (
        pairs.withColumns({"a": pieces(col("text_a")), "b": pieces(col("text_b"))})
        .select(
            least("text_a", "text_b").alias("text_a"),
            greatest("text_a", "text_b").alias("text_b"),
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _build_ngram_prefixes(texts: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Compute each text's size, prefix, bitmaps and ``slack`` (max trigrams a match may lack)."""
    trigrams = texts.select("id", explode(pieces(col("text"))).alias("piece"))
    trigrams = trigrams.withColumn("piece", xxhash64("piece"))
    # Encode each trigram as one long: its log frequency in the high bits, its hash in the low 40.
    code = expr(
        "shiftleft(bigint(ln(count) * 1000), 40) + shiftrightunsigned(piece, 24)"
    )
    codes = materialize(
        trigrams.groupBy("piece").count().select("piece", code.alias("code"))
    )
    encoded = (
        trigrams.join(codes, "piece")
        .groupBy("id")
        .agg(collect_list("code").alias("codes"))
    )

    def build_bitmap_sql(word: int) -> str:
        bit = f"if(code div 64 % {len(_BITMAP_COLUMNS)} = {word}, shiftleft(1L, int(code % 64)), 0L)"
        return f"aggregate(codes, 0L, (bits, code) -> bits | {bit})"

    slack = f"int(bigint(size(codes)) * {(1 - min_similarity).numerator} div {(1 - min_similarity).denominator})"
    return encoded.selectExpr(
        "id",
        "bigint(size(codes)) AS size",
        f"{slack} AS slack",
        f"slice(sort_array(codes), 1, {slack} + {MAX_DEPTH}) AS front",
        *[
            f"{build_bitmap_sql(word)} AS {name}"
            for word, name in enumerate(_BITMAP_COLUMNS)
        ],
    )


def _extend_buckets(members: DataFrame, depth: int) -> DataFrame:
    """Explode members into one sub-bucket per trigram that could be the ``depth``-th shared one."""
    candidates = F.slice("front", col("used") + 1, col("slack") + depth - col("used"))
    return members.select("*", posexplode(candidates).alias("skipped", "piece")).select(
        "id",
        "size",
        "slack",
        *_BITMAP_COLUMNS,
        xxhash64("bucket", "piece").alias("bucket"),
        (col("used") + col("skipped") + 1).alias("used"),
        lit(depth).alias("depth"),
    )


def _buckets(prefixes: DataFrame) -> DataFrame:
    """Assign texts to comparison buckets, each with a ``tiles`` by ``tiles`` comparison grid."""
    members = _extend_buckets(
        prefixes.withColumns({"bucket": lit(0), "used": lit(0)}), 1
    )
    finalized = []
    for depth in range(1, MAX_DEPTH + 1):
        tile_counts = members.groupBy("bucket").agg(
            ceil(count("*") / BUCKET_ROWS).alias("tiles")
        )
        oversized = materialize(tile_counts.filter("tiles > 1"))
        members = members.join(oversized, "bucket", "left").fillna(1, ["tiles"])
        if depth == MAX_DEPTH or oversized.isEmpty():
            break
        # Very short texts can match without sharing another trigram, so compare them here too.
        too_short = col("size") - col("slack") <= depth
        finalized.append(members.filter((col("tiles") == 1) | too_short))
        to_split = members.filter("tiles > 1").join(
            prefixes.select("id", "front"), "id"
        )
        members = materialize(_extend_buckets(to_split, depth + 1))
    return reduce(DataFrame.unionByName, finalized, members)


def _find_candidate_pairs(members: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return id pairs that share a bucket, pruned by two cheap upper bounds on trigram overlap."""
    tile_index = pmod(xxhash64("id"), col("tiles"))
    tiled = members.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    a = tiled.withColumn("tile", tile_index * col("tiles") + col("other")).alias("a")
    b = tiled.withColumn("tile", col("other") * col("tiles") + tile_index).alias("b")

    total_size = col("a.size") + col("b.size")
    positional_bound = expr("a.depth + least(a.size - a.used, b.size - b.used)")
    hamming_distance = sum(
        expr(f"bit_count(a.{word} ^ b.{word})") for word in _BITMAP_COLUMNS
    )
    twice_max_overlap = least(positional_bound * 2, total_size - hamming_distance)
    is_candidate = (
        twice_max_overlap * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * 2 * min_similarity.numerator
    )
    return (
        a.join(b, ["bucket", "tile"])
        .filter((col("a.id") < col("b.id")) & is_candidate)
        .select(col("a.id").alias("a"), col("b.id").alias("b"))
        .distinct()
    )
