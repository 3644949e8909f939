"""Helpers for building and merging string map columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
)


def create_string_map(values: Mapping[str, Column | str | None]) -> Column:
    """A ``map<string,string>`` of constants and columns."""
    entries = [(lit(key), lit(value).cast("string")) for key, value in values.items()]
    return create_map(*[column for entry in entries for column in entry]).cast(
        "map<string,string>"
    )


def merge_maps(*maps: Column) -> Column:
    """Merge maps, skipping null maps. Later values override earlier ones, even when null."""

    def merge_pair(base: Column, overrides: Column) -> Column:
        base_only = map_filter(base, lambda key, _: ~map_contains_key(overrides, key))
        return coalesce(map_concat(base_only, overrides), overrides, base)

    return reduce(merge_pair, maps)
