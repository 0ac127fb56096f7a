"""Landing zone CSV I/O: a header row, one record per line, and quotes escaped by doubling."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, expr, from_csv, inline, lit, trim
from pyspark.sql.streaming import DataStreamReader

from giftledger.schemas import SOURCE_FIELDS, SOURCE_FILE, string_columns_ddl
from giftledger.sources import tables

SOURCE_ENCODING = "ISO-8859-1"

# Preserve values on read and write: whitespace is not trimmed and backslashes are literal.
_FIELD_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_DIALECT = _FIELD_DIALECT | {"header": "true", "lineSep": "\n"}

# Use Unicode noncharacters as the delimiter and quote so each line is read as a single field.
_WHOLE_LINE_OPTIONS = CSV_DIALECT | {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
}

Paths = str | list[str]

# By default, a file stream skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Word separators in column headers.
_SEPARATORS = re.compile(r"[\s,;{}()=/]+|-")


def column_name(header: str) -> str:
    """Convert a header to snake case, dropping any BOM and other non-ASCII characters."""
    ascii_text = header.encode("ascii", "ignore").decode()
    return "_".join(_SEPARATORS.split(ascii_text.lower())).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`column_name`, raising ``ValueError`` on name collisions."""
    names = [column_name(header) for header in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"several headers normalize to the same name: {duplicates}")
    return df.toDF(*names)


def _read_record_lines(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    paths: Paths,
    encoding: str,
) -> DataFrame:
    """Read each ``line`` with its source file, skipping headers and empty or space-only lines.

    Lines are split on LF only, and one trailing CR is stripped. Only the CSV source can skip a
    header by position while splitting files, but it also drops lines that contain only tabs or
    control characters. A second, plain-text scan recovers those lines.
    """

    def scan_lines(file_format: str, **options: str) -> DataFrame:
        lines_df = (
            reader_factory()
            .schema("value string")
            .options(recursiveFileLookup=True, **options)
        )
        source_file = col("_metadata.file_path").alias(SOURCE_FILE)
        return lines_df.load(paths, file_format).select("value", source_file)

    line_bytes = col("value").cast("binary")
    is_control_or_space = (line_bytes < lit(b"!")) & col("value").rlike(
        r"\A[\x00-\x20]*\z"
    )
    recovered_df = scan_lines("text", lineSep="\n").filter(is_control_or_space)
    line = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return (
        scan_lines("csv", encoding=encoding, **_WHOLE_LINE_OPTIONS)
        .union(recovered_df)
        .select(line.alias("line"), SOURCE_FILE)
        .filter(trim("line") != "")
    )


def _parse_csv_lines(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse each line as CSV, padding short records with nulls and dropping extra fields."""
    record = from_csv("line", string_columns_ddl(names), _FIELD_DIALECT)
    return lines_df.select(inline(array(record)), SOURCE_FILE)


def read_by_header(
    spark: SparkSession, paths: Paths, encoding: str = SOURCE_ENCODING
) -> DataFrame:
    """Read CSV files into string columns named after the normalized headers.

    Directories are read recursively, and each record includes its ``_source_file``.
    """
    header_reader = spark.read.options(
        encoding=encoding, recursiveFileLookup=True, **_FIELD_DIALECT
    )
    names = normalize_headers(header_reader.csv(paths, header=True)).columns
    return _parse_csv_lines(
        _read_record_lines(lambda: spark.read, paths, encoding), names
    )


def read_by_position(
    spark: SparkSession, paths: Paths, encoding: str = SOURCE_ENCODING
) -> DataFrame:
    """Like :func:`read_by_header`, but map the 27 filing fields by position, ignoring headers."""
    return _parse_csv_lines(
        _read_record_lines(lambda: spark.read, paths, encoding), SOURCE_FIELDS
    )


def read_as_stream(
    spark: SparkSession, folder: str, encoding: str = SOURCE_ENCODING
) -> DataFrame:
    """Like :func:`read_by_position`, but stream files as they arrive under ``folder``."""

    def create_reader() -> DataStreamReader:
        return spark.readStream.option("maxFileAge", MAX_FILE_AGE)

    return _parse_csv_lines(
        _read_record_lines(create_reader, folder, encoding), SOURCE_FIELDS
    )


def overwrite_csv(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the ``target`` directory with UTF-8 files in ``CSV_DIALECT``, including headers."""
    tables.validate_overwrite_path(df.sparkSession, target)
    with tables.replacing(df.sparkSession, target) as staging_path:
        df.write.partitionBy(*partition_by).options(**CSV_DIALECT).csv(staging_path)
