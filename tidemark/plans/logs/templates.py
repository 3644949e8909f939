"""Mine log message templates from token frequencies, without predefined patterns.

Bracketed text and tokens containing a digit are first masked as parameters, which reduces the
messages to far fewer shapes. Shapes with the same simple logger name and first token form a family.
Within a family, a token position that is not dominated by a few tokens is also a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    xxhash64,
)

from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

WILDCARD = "<*>"
# A position is constant if its top LEADING_WORDS tokens cover at least LEADING_SHARE of its
# records. A relative threshold tolerates outliers regardless of log size.
LEADING_WORDS = 6
LEADING_SHARE = 0.98
# Even at a constant position, a token with less support is a parameter, unless it covers at least
# half of its family's records.
MIN_SUPPORT = 5

_BRACKETED_PATTERN = r"(?<=\[)[^\[\]]+(?=\])|(?<=\()[^()]+(?=\))"
_DIGIT_TOKEN_PATTERN = r"(?<![^\s=\[(])[^\s=\[\]()0-9]*+[0-9][^\s\[\]()]*"
_REPEATED_WILDCARD_PATTERN = r"<\*>(?: <\*>(?![^ ]))++"


def assign_templates(records: DataFrame) -> DataFrame:
    """Replace ``logger`` and ``message`` with ``template_id`` and ``template``."""
    passthrough_cols = [
        name for name in records.columns if name not in ("logger", "message")
    ]
    source = substring_index("logger", ".", -1).alias("source")
    # Normalising digits is cheap and leaves far fewer distinct messages for the expensive regexes.
    normalised_message = regexp_replace("message", "[0-9]+", "0").alias("outline")
    normalised = materialize(
        records.select(*passthrough_cols, source, normalised_message)
    )
    shape_id = xxhash64("source", "outline").alias("shape_id")
    shapes = (
        normalised.groupBy("source", "outline")
        .agg(count("*").alias("records"))
        .select(
            shape_id, "source", "records", _mask_message(col("outline")).alias("shape")
        )
        .withColumn("family", xxhash64("source", substring_index("shape", " ", 1)))
    )
    templates = materialize(_derive_templates(materialize(shapes)))
    joined = salted_join(
        normalised.select(*passthrough_cols, shape_id), templates, ["shape_id"]
    )
    return joined.select(
        *passthrough_cols, xxhash64("template").alias("template_id"), "template"
    )


def _mask_message(message: Column) -> Column:
    masked = regexp_replace(
        message, f"{_BRACKETED_PATTERN}|{_DIGIT_TOKEN_PATTERN}", WILDCARD
    )
    return trim(regexp_replace(masked, r"\s{2,}|[^\S ]", " "))


def _derive_templates(shapes: DataFrame) -> DataFrame:
    """Derive the ``template`` for each distinct shape."""
    token_key = ["family", "place", "word"]
    tokens = shapes.select(
        "shape_id",
        "family",
        "records",
        posexplode(split("shape", " ")).alias("place", "word"),
    )
    support = materialize(
        tokens.groupBy(*token_key).agg(F.sum("records").alias("support"))
    )
    constant_positions = _find_constant_positions(support)
    family_counts = shapes.groupBy("family").agg(
        F.sum("records").alias("family_records")
    )
    constants = (
        support.join(
            materialize(constant_positions.join(family_counts, "family")),
            ["family", "place"],
        )
        .filter(col("support") >= least(lit(MIN_SUPPORT), col("family_records") / 2))
        .select(*token_key, col("word").alias("constant"))
    )
    indexed_token = struct("place", coalesce("constant", lit(WILDCARD)).alias("text"))
    template_text = array_join(sort_array(collect_list(indexed_token))["text"], " ")
    return (
        tokens.join(constants, token_key, "left")
        .groupBy("shape_id")
        .agg(
            regexp_replace(template_text, _REPEATED_WILDCARD_PATTERN, WILDCARD).alias(
                "template"
            )
        )
    )


def _find_constant_positions(support: DataFrame) -> DataFrame:
    position_key = ["family", "place"]
    rank = row_number().over(Window.partitionBy(*position_key).orderBy(desc("support")))
    top_tokens = support.withColumn("rank", rank).filter(col("rank") <= LEADING_WORDS)
    top_support, total_support = (
        tokens.groupBy(*position_key).agg(F.sum("support").alias(name))
        for tokens, name in ((top_tokens, "covered"), (support, "records"))
    )
    is_constant = col("covered") >= LEADING_SHARE * col("records")
    return (
        top_support.join(total_support, position_key)
        .filter(is_constant)
        .select(*position_key)
    )
