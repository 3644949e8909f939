"""A PDF sink that paginates and encodes text in parallel, then writes each file from one task."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.files import SharedPath

# A4 in 9-point Courier with 40-point margins.
PAGE_COLUMNS, PAGE_LINES = 94, 66

# The PDF viewer supplies both fonts: Courier for Western text and a Japanese font for the rest.
_FONTS = (
    b"<</Font<</Western<</Type/Font/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>"
    b"/Wide<</Type/Font/Subtype/Type0/BaseFont/HeiseiKakuGo-W5/Encoding/UniJIS-UTF16-H"
    b"/DescendantFonts[<</Type/Font/Subtype/CIDFontType0/BaseFont/HeiseiKakuGo-W5"
    b"/CIDSystemInfo<</Registry(Adobe)/Ordering(Japan1)/Supplement 5>>"
    b"/FontDescriptor 4 0 R>>]>>>>>>"
)
_WIDE_METRICS = (
    b"<</Type/FontDescriptor/FontName/HeiseiKakuGo-W5/Flags 4/FontBBox[0 -250 1000 900]"
    b"/ItalicAngle 0/Ascent 750/Descent -250/CapHeight 750/StemV 100>>"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def paginate(paragraphs: Column) -> Column:
    """Wrap an array of paragraphs to the page width and split it into pages (arrays of lines)."""
    line_pattern = rf"[^\n]{{0,{PAGE_COLUMNS}}}\n|[^\n]{{1,{PAGE_COLUMNS}}} |[^\n]{{{PAGE_COLUMNS}}}"
    text = concat(array_join(paragraphs, "\n"), lit("\n"))

    def split_into_pages(lines: Column) -> Column:
        page_starts = sequence(lit(1), size(lines), lit(PAGE_LINES))
        return transform(page_starts, lambda start: F.slice(lines, start, PAGE_LINES))

    return transform(
        F.array(regexp_extract_all(text, lit(line_pattern), 0)), split_into_pages
    )[0]


def write_pdfs(chapters: DataFrame, folder: str) -> DataFrame:
    """Write ``(file, chapter, paragraphs)`` rows as PDFs when the result is evaluated.

    Each chapter starts on a new page. The result has one row per PDF: its ``file``, any extra
    columns from its first chapter, ``page_count`` and ``byte_count``. Pages are streamed to a
    temporary file that is renamed on completion, so task retries are safe. The folder may be on any
    file system that PyArrow supports.
    """
    folder_uri = SharedPath(chapters.sparkSession, folder).uri()
    metadata_schema = chapters.drop("chapter", "paragraphs").schema
    output_schema = (
        StructType([*metadata_schema])
        .add("page_count", "long")
        .add("byte_count", "long")
    )
    arrow_schema = to_arrow_schema(output_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        ensure_dir = cache(fs.create_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        written_files = []
        for file_name, pages in groupby(rows, key=itemgetter("file")):
            first_page, parent_dir = (
                next(pages),
                f"{root}/{file_name}".rpartition("/")[0],
            )
            temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
            ensure_dir(parent_dir)
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as out:
                page_count = encode_pdf(
                    (page["content"] for page in chain([first_page], pages)), out
                )
                file_stats = {"page_count": page_count, "byte_count": out.tell()}
            fs.move(temp_path, f"{root}/{file_name}")
            written_files.append(
                {column: first_page[column] for column in metadata_schema.names}
                | file_stats
            )
        yield pa.RecordBatch.from_pylist(written_files, arrow_schema)

    def encode_pages(pages: pa.Array) -> pa.Array:
        return pa.array([page_content(lines.as_py()) for lines in pages], pa.binary())

    pages = posexplode(paginate(col("paragraphs"))).alias("page", "lines")
    return (
        chapters.select(*metadata_schema.names, "chapter", pages)
        .withColumn("content", arrow_udf(encode_pages, "binary")("lines"))
        .repartition("file")
        .sortWithinPartitions("file", "chapter", "page")
        .select(*metadata_schema.names, "content")
        .mapInArrow(write_partition, output_schema)
    )


def page_content(lines: list[str]) -> bytes:
    """Encode a page of text lines as a PDF content stream."""
    return b"BT 11 TL 40 795 Td %b ET" % b" T*\n".join(
        map(_encode_text_operators, lines)
    )


def encode_pdf(pages: Iterable[bytes], out: BinaryIO) -> int:
    """Write page content streams as one PDF with page numbers, and return the page count."""
    offsets = array("Q")

    def write_object(body: bytes) -> None:
        offsets.append(out.tell())
        out.write(b"%d 0 obj\n%b\nendobj\n" % (len(offsets) + 1, body))

    # Object 1, the page tree, is written last.
    out.write(b"%PDF-1.5\n")
    for body in (b"<</Type/Catalog/Pages 1 0 R>>", _FONTS, _WIDE_METRICS):
        write_object(body)
    page_count = 0
    for page_count, content in enumerate(pages, 1):
        body = b"%b BT 40 40 Td %b ET" % (
            content,
            _encode_text_operators(f"Page {page_count}"),
        )
        write_object(b"<</Length %d>>\nstream\n%b\nendstream" % (len(body), body))
        write_object(
            b"<</Type/Page/Parent 1 0 R/Contents %d 0 R>>" % (3 + 2 * page_count)
        )
    offsets.insert(0, out.tell())
    out.write(b"1 0 obj\n<</Type/Pages/MediaBox[0 0 595 842]/Resources 3 0 R/Kids[")
    out.writelines(
        b"%d 0 R " % (6 + 2 * page_index) for page_index in range(page_count)
    )
    out.write(b"]/Count %d>>\nendobj\n" % page_count)

    xref_offset = out.tell()
    xref_size = len(offsets) + 1
    out.write(b"xref\n0 %d\n0000000000 65535 f \n" % xref_size)
    out.writelines(b"%010d 00000 n \n" % offset for offset in offsets)
    out.write(
        b"trailer\n<</Size %d/Root 2 0 R>>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, xref_offset)
    )
    return page_count


def _encode_text_operators(line: str) -> bytes:
    """Encode a line as PDF text operators. Wide characters are scaled to one Courier column."""
    line = line.rstrip("\r\n").replace("\t", " ")
    runs = [(True, line)] if line.isascii() else groupby(line, key=_is_cp1252)
    return " ".join(
        (
            f"/Western 9 Tf <{''.join(run).encode('cp1252').hex()}> Tj"
            if is_western
            else f"/Wide 9 Tf 60 Tz <{''.join(run).encode('utf-16-be').hex()}> Tj 100 Tz"
        )
        for is_western, run in runs
    ).encode()


def _is_cp1252(character: str) -> bool:
    return bool(character.encode("cp1252", "ignore"))
