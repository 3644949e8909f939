"""Pivot entity-attribute-value (EAV) rows with effective dates and soft deletes into records."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tidemark.functions.text import blank_to_null
from tidemark.operators.reshape import max_per_key
from tidemark.operators.update import CLEAR, KEEP, SET
from tidemark.operators.versions import filter_latest_version, is_active


@dataclass(frozen=True)
class Attribute:
    """An attribute's output name, its code in the source table, and its value column."""

    name: str
    code: str
    column: str


@dataclass(frozen=True)
class AttributeTable:
    """The column names of an EAV table, and the attributes to read from it.

    A version is all rows with the same entity, attribute and effective date. Each version is first
    aggregated to one row, which bounds an entity's row count by the number of calendar days.
    """

    entity: str
    code: str
    effective: str
    deleted: str
    modified: str
    attributes: tuple[Attribute, ...]

    def only(self, *attributes: Attribute) -> AttributeTable:
        """The same table, read for other attributes."""
        return replace(self, attributes=attributes)

    def latest_rows(self, df: DataFrame) -> DataFrame:
        """Return all rows of each attribute's latest live version, including soft-deleted ones."""
        return filter_latest_version(
            self._usable(df),
            [self.entity, self.code],
            self.effective,
            is_active(self.deleted),
        )

    def versions(self, df: DataFrame, *, every_entity: bool = False) -> DataFrame:
        """Aggregate to one row per version, with its last modified time.

        A version is ``live`` if any of its rows is, and ``cleared`` if any is deleted or is live
        and blank. ``value`` is the maximum trimmed live value. Rows with other attributes or no
        effective date are dropped, or become versions with a null code if ``every_entity`` is set.
        """
        if every_entity:
            df = df.withColumn(self.code, when(self._is_usable(), col(self.code)))
        else:
            df = self._usable(df)
        value = blank_to_null(
            coalesce(*[when(self._is(a), col(a.column)) for a in self.attributes])
        )
        is_live = col(self.deleted).eqNullSafe(False)
        row_versions = df.select(
            self.entity,
            self.code,
            self.effective,
            is_live.alias("live"),
            (col(self.deleted).eqNullSafe(True) | (is_live & value.isNull())).alias(
                "cleared"
            ),
            when(is_live, value).alias("value"),
            self.modified,
        )
        return self.merge_versions(row_versions)

    def merge_versions(self, versions: DataFrame) -> DataFrame:
        """Merge partially aggregated versions. Order and duplicates do not affect the result."""
        return versions.groupBy(self.entity, self.code, self.effective).agg(
            *[
                F.max(name).alias(name)
                for name in ("live", "cleared", "value", self.modified)
            ]
        )

    def drop_superseded(self, versions: DataFrame) -> DataFrame:
        """Drop versions older than the latest live one, as no later row can make them current."""
        window = Window.partitionBy(self.entity, self.code)
        latest_live_date = F.max(when(col("live"), col(self.effective))).over(window)
        return (
            versions.withColumn("_current", latest_live_date)
            .filter(isnull("_current") | (col(self.effective) >= col("_current")))
            .drop("_current")
        )

    def pivot(self, versions: DataFrame, *, every_entity: bool = False) -> DataFrame:
        """Pivot to one row per entity with a live version, giving each attribute's state and value.

        With ``every_entity``, entities without a live version get a row of nulls.
        """
        wide_df = self.spread(versions, every_entity=every_entity)
        return self.decide(max_per_key(self.entity, wide_df))

    def spread(self, versions: DataFrame, *, every_entity: bool = False) -> DataFrame:
        """Put each live version in its attribute's column, as a struct that sorts by date."""
        version = struct(self.effective, "cleared", "value", self.modified)
        if every_entity:
            version = when(col("live"), version)
        else:
            versions = versions.filter("live")
        columns = [when(self._is(a), version).alias(a.name) for a in self.attributes]
        return versions.select(self.entity, *columns)

    def decide(self, latest_df: DataFrame) -> DataFrame:
        """Derive ``<name>_state``, ``<name>_value`` and last modified time from the latest structs.

        The state is ``clear`` or ``set``, or ``keep`` if only other attributes have a version.
        It is stored in a separate column so that it cannot collide with a real value.
        """
        names = [attribute.name for attribute in self.attributes]
        default = when(coalesce(*names).isNotNull(), KEEP)
        fields = {}
        for name in names:
            cleared = col(f"{name}.cleared")
            fields[f"{name}_state"] = (
                when(cleared, CLEAR).when(~cleared, SET).otherwise(default)
            )
            fields[f"{name}_value"] = when(~cleared, col(f"{name}.value"))
        fields[self.modified] = array_max(
            array(*[f"{n}.{self.modified}" for n in names])
        )
        return latest_df.withColumns(fields).drop(*names)

    def dated_values(self, versions: DataFrame) -> DataFrame:
        """Return the effective ``value`` of each live version, or null if it is cleared."""
        value = when(~col("cleared"), col("value")).alias("value")
        return versions.filter("live").select(
            self.entity, self.code, self.effective, value
        )

    def timeline(self, versions: DataFrame) -> DataFrame:
        """Build SCD Type 2 intervals of unchanged value, as ``[valid_from, valid_to)``."""
        window = Window.partitionBy(self.entity, self.code).orderBy(self.effective)
        is_first = lag(self.effective).over(window).isNull()
        return (
            self.dated_values(versions)
            .withColumn(
                "_opens", is_first | ~lag("value").over(window).eqNullSafe(col("value"))
            )
            .filter("_opens")
            .select(
                self.entity,
                self.code,
                col(self.effective).alias("valid_from"),
                lead(self.effective).over(window).alias("valid_to"),
                "value",
            )
        )

    def as_of(self, versions: DataFrame, days: DataFrame) -> DataFrame:
        """Look up each ``<name>_value`` as of every distinct entity and ``day`` in ``days``.

        Lookups and versions are unioned and sorted, so cost grows with their sum, not product.
        """
        history = self.dated_values(versions).withColumnRenamed(self.effective, "day")
        lookups = (
            days.select(self.entity, "day").distinct().withColumn("_asked", lit(True))
        )
        window = Window.partitionBy(self.entity).orderBy(
            "day", asc_nulls_first("_asked")
        )
        return (
            history.unionByName(lookups, allowMissingColumns=True)
            .select(self.entity, "day", "_asked", *self.carried_values(window))
            .filter("_asked")
            .drop("_asked")
        )

    def carried_values(self, window: WindowSpec) -> list[Column]:
        """Forward-fill each ``<name>_value`` over ``dated_values``. A clear resets it to null."""
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return [
            last(when(self._is(attribute), struct("value")), ignorenulls=True)
            .over(running_window)["value"]
            .alias(f"{attribute.name}_value")
            for attribute in self.attributes
        ]

    def _is(self, attribute: Attribute) -> Column:
        return col(self.code) == attribute.code

    def _usable(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_usable())

    def _is_usable(self) -> Column:
        is_selected = col(self.code).isin(
            [attribute.code for attribute in self.attributes]
        )
        return is_selected & isnotnull(self.entity) & isnotnull(self.effective)
