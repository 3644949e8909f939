"""Text layout and file naming for rendered reports."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    greatest,
    length,
    lit,
    md5,
    regexp_extract_all,
    rpad,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField

from tidemark.plans.reports import content

# Placeholders resolve to the parameter of the same name; {REPORT_NAME} is the report's name.
PAGE_TEMPLATE = """\
MAPPING REPORT: {REPORT_NAME}
Licensed to {LICENSEDTO} - {FOOTER}

Mapping         {MAPID}
Workflow state  {WORKFLOW_STATE}
Ticket          {USER_DEFINED_FIELD1}
Planning        {USER_DEFINED_FIELD2}
Join condition  {USER_DEFINED_FIELD3}
Remark          {USER_DEFINED_FIELD5}

Query
{USER_DEFINED_FIELD4}"""

_CELL_WIDTH = 14
# File systems allow about 255 bytes per name and 4,096 per path. A character takes up to 4 bytes.
_SEGMENT_CHARS, _MAX_SEGMENTS = 50, 16
_UNSAFE_PATH_CHAR_PATTERN = r'[\x00-\x1F\x7F"%*/:<>?\\|]'


def render_chapters(reports: DataFrame, template: str = PAGE_TEMPLATE) -> DataFrame:
    """Render the ``paragraphs`` of each report's ``file`` as chapters sortable by section and part.

    Consecutive sections share a chapter, unless a section may continue in a later part.
    """
    is_first_part = col("part") == 0
    chapter_start = lit(0)
    fragments = [
        _build_section_struct(
            chapter_start, when(is_first_part, array(_render_template(template)))
        )
    ]
    for index, section in enumerate(reports.schema["sections"].dataType):
        fragments.append(
            _build_section_struct(
                when(is_first_part, chapter_start).otherwise(index),
                _render_table(section),
            )
        )
        is_full = size(col("sections")[section.name]) >= content.PART_LINES
        chapter_start = when(is_full, index + 1).otherwise(chapter_start)

    non_null_fragments = F.filter(
        array(*fragments), lambda fragment: fragment["paragraphs"].isNotNull()
    )
    chapter_fragments = F.filter(
        "pieces", lambda fragment: fragment["section"] == col("section")
    )
    return (
        reports.select(
            "map_id", "report_name", "part", non_null_fragments.alias("pieces")
        )
        .withColumn("section", explode(array_distinct("pieces.section")))
        .select(
            "map_id",
            "report_name",
            _build_file_name().alias("file"),
            struct("section", "part").alias("chapter"),
            flatten(chapter_fragments["paragraphs"]).alias("paragraphs"),
        )
    )


def _build_section_struct(section: Column, paragraphs: Column) -> Column:
    return struct(section.alias("section"), paragraphs.alias("paragraphs"))


def _render_template(template: str) -> Column:
    fragments = [lit("")]
    for text, name, _, _ in Formatter().parse(template):
        fragments.append(lit(text))
        if name:
            value = (
                col("report_name") if name == "REPORT_NAME" else col("parameters")[name]
            )
            fragments.append(coalesce(value, lit("-")))
    return concat(*fragments)


def _render_table(section: StructField) -> Column:
    """Render a section's lines in this part, with a header in the first part. Null if empty."""
    lines = col("sections")[section.name]
    columns = section.dataType.elementType.names

    def format_line(line: Column) -> Column:
        cells = [coalesce(line[name].cast("string"), lit("-")) for name in columns]
        padded = [
            rpad(c, greatest(length(c), lit(_CELL_WIDTH)), " ") for c in cells[:-1]
        ]
        return concat_ws(" ", *padded, cells[-1])

    column_headers = " ".join(name.ljust(_CELL_WIDTH) for name in columns).rstrip()
    title = array(lit(f"\n{section.name.upper()}\n{column_headers}"))
    header = when(col("part") == 0, title).otherwise(array())
    return when(size(lines) > 0, concat(header, transform(lines, format_line)))


def _build_file_name() -> Column:
    """Build the relative path ``<hash_prefix>/<name>.<map_id>.pdf``.

    The id prevents name collisions and the hash prefix keeps directories small. Only path-unsafe
    characters are percent-encoded. Long names are split across nested directories and truncated
    to fit the path length limit.
    """

    def escape_char(char: Column, index: Column) -> Column:
        # A leading dot or underscore would hide the file, and ".." would allow path traversal.
        is_unsafe = char.rlike(_UNSAFE_PATH_CHAR_PATTERN) | (index == 0) & char.isin(
            ".", "_"
        )
        return when(is_unsafe, format_string("%%%02X", F.ascii(char))).otherwise(char)

    def escape_segment(segment: Column) -> Column:
        chars = regexp_extract_all(segment, lit("(?s)."), 0)
        return array_join(transform(chars, escape_char), "")

    segments = regexp_extract_all("report_name", lit(f"(?s).{{1,{_SEGMENT_CHARS}}}"), 0)
    name = array_join(
        transform(F.slice(segments, 1, _MAX_SEGMENTS), escape_segment), "/"
    )
    return format_string(
        "%s/%s.%d.pdf", substring(md5("report_name"), 1, 2), name, "map_id"
    )
