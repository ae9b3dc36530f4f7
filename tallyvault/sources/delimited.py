"""Read and write delimited text files with a header row, as exported by spreadsheets and databases.

Quotes inside a value are escaped by doubling. An empty field is null, while a quoted empty field is an empty string.
"""

import codecs
import sys
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate
from pyspark.sql.types import StringType, StructType

from tallyvault.sources.folders import read_bytes

DEFAULT_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps Python codec names to Spark charset names where they differ.
_CHARSETS = {
    "ascii": "us-ascii",
    "iso8859-1": "iso-8859-1",
    "utf-8-sig": "utf-8",
    "utf-16-be": "utf-16be",
    "utf-16-le": "utf-16le",
}
_LATIN_1 = bytes(range(256)).decode("latin-1")
_HEADER_BYTES = 1 << 16


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "utf-8",
    **csv_options: str
) -> DataFrame:
    """Read delimited files with an explicit schema, failing on a header mismatch or a malformed record.

    The line separator (LF or CRLF) is detected from each file's header, and quoted line breaks are preserved.
    A byte order mark is skipped. Any single-byte encoding is supported in addition to Spark's built-in ones.
    """
    codec = codecs.lookup(encoding)
    charmap = getattr(
        sys.modules[codec.incrementaldecoder.__module__], "decoding_table", None
    )
    charset = "iso-8859-1" if charmap else _CHARSETS.get(codec.name, codec.name)
    # Spark reads every value equal to nullValue as null, so use a sentinel that never occurs in the data.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }

    def read_files(line_sep: str, files: list[str]) -> DataFrame:
        options = (
            DEFAULT_CSV_OPTIONS
            | strict_options
            | {"lineSep": line_sep, "encoding": charset}
            | csv_options
        )
        return (
            spark.read.schema(schema)
            .options(**options)
            .csv(path)
            .filter(col("_metadata.file_path").isin(files))
        )

    files_by_line_sep = _group_files_by_line_separator(spark, path, encoding) or {
        "\n": []
    }
    df = reduce(
        DataFrame.union,
        (read_files(line_sep, files) for line_sep, files in files_by_line_sep.items()),
    )
    columns_to_decode = [
        field.name for field in schema if charmap and field.dataType == StringType()
    ]
    return df.withColumns(
        {name: translate(name, _LATIN_1[1:], charmap[1:]) for name in columns_to_decode}
    )


def _group_files_by_line_separator(
    spark: SparkSession, path: str, encoding: str
) -> dict[str, list[str]]:
    """Group files by their header's line separator. Spark's auto-detection would also alter quoted line breaks."""
    files_by_line_sep = defaultdict(list)
    for location, file in (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "_metadata.file_path")
        .collect()
    ):
        header, *_ = (
            read_bytes(spark, location, _HEADER_BYTES)
            .decode(encoding, "ignore")
            .partition("\n")
        )
        files_by_line_sep["\r\n" if header.endswith("\r") else "\n"].append(file)
    return files_by_line_sep


def write_delimited(df: DataFrame, path: str, **csv_options: str) -> None:
    """Write delimited files to a new folder, in a format that round-trips through ``read_delimited``."""
    df.write.options(**DEFAULT_CSV_OPTIONS | csv_options).csv(path)
