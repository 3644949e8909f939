"""Read and write CSV extracts that round-trip values losslessly.

Nulls are empty fields and empty strings are ``""``. Quotes are doubled, as in RFC 4180. Values may
contain line breaks, so files are not splittable: deliver a large extract as multiple files.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default value would drop a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_extract(df: DataFrame, folder: str) -> None:
    """Append the DataFrame to a folder as new CSV files with a header row."""
    df.write.mode("append").options(**_CSV_OPTIONS).csv(folder, lineSep="\n")


def read_extract(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all CSV files under a folder, failing on a header or data type mismatch.

    Each file's line ending (LF or CRLF) is detected from its header. In a CRLF file, a CRLF inside
    a value is read as LF.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        # Empty fields become this sentinel and then null, so it must not collide with real data.
        nullValue=uuid4().hex,
    )
