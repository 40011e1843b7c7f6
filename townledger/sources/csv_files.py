"""Parse CSV files stored in a ``content`` column, using each file's own header.

Spark's CSV reader applies one column order to all files, but these publishers reorder, add and drop
columns between files. The dialect is comma-delimited, with ``"`` quoting, ``""`` escapes, LF or
CRLF line endings and no multiline fields. Byte-order marks, empty lines and extra fields are ignored.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.functions.text import lookup
from townledger.operators.frames import with_computed_once

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_AND_COMMA = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_HEADER_AND_START_OF_DATA = r"\A\ufeff*+(?:\r?\n)*+([^\n]*+(?:\r?\n)*+[^\n]?)"


def parse_csv_rows(
    files_df: DataFrame,
    columns: Sequence[str] | Mapping[str, str | int],
    *,
    normalize_header: Callable[[Column], Column] | None = None,
    title_lines: int = 0,
) -> DataFrame:
    """Return one row per data line: passthrough columns, 0-based ``line_no`` and ``columns``.

    Args:
        files_df: One row per file, with its text in ``content``. Other columns are passed through.
        columns: Headers to read, or a mapping from output name to header or 0-based position.
            Values remain strings to preserve leading zeros in IDs; empty or missing fields are null.
        normalize_header: Applied to each header before it is matched.
        title_lines: The number of lines to skip before the header.
    """
    column_mapping = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    lines = F.col("lines")
    header = _parse_header(F.get(lines, title_lines))
    if normalize_header:
        header = F.transform(header, lambda name: normalize_header(name))
    positions = [
        (
            F.lit(source)
            if isinstance(source, int)
            else F.array_position("header", source) - 1
        )
        for source in column_mapping.values()
    ]
    data_lines = F.slice(lines, title_lines + 2, F.array_size(lines))
    lines_df = (
        files_df.select(
            *passthrough_cols,
            F.array_remove(F.split(_normalize_content(), "\n"), "").alias("lines"),
        )
        .withColumn("header", header)
        .withColumn("positions", F.array(*positions).cast("array<int>"))
        .select(
            *passthrough_cols,
            "positions",
            F.posexplode(data_lines).alias("line_no", "line"),
        )
    )
    value_cols = [
        _parse_field(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(column_mapping)
    ]
    return with_computed_once(lines_df, fields=_fields(F.col("line"))).select(
        *passthrough_cols, "line_no", *value_cols
    )


def parse_csv_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` and ``has_data`` without splitting the whole file."""
    prefix = F.regexp_extract("content", _HEADER_AND_START_OF_DATA, 1)
    return (
        with_computed_once(
            files_df, opening=F.array_remove(F.split(prefix, "(?:\r?\n)++"), "")
        )
        .withColumns(
            {
                "header": _parse_header(F.get("opening", 0)),
                "has_data": F.array_size("opening") > 1,
            }
        )
        .drop("content", "opening")
    )


def prepend_csv_column(
    name: str, value: Column, header_mapping: Mapping[str, str]
) -> Column:
    """Prepend a constant column to the CSV in ``content`` and rename the mapped headers."""

    def rewrite_line(line: Column, index: Column) -> Column:
        headers = F.transform(
            _fields(line),
            lambda raw_name: F.coalesce(
                lookup(_parse_field(raw_name), header_mapping), raw_name
            ),
        )
        field = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        header = F.concat_ws(",", F.lit(name), headers)
        return F.when(index == 0, header).otherwise(F.concat_ws(",", field, line))

    return F.array_join(
        F.transform(
            F.array_remove(F.split(_normalize_content(), "\n"), ""), rewrite_line
        ),
        "\n",
    )


def _normalize_content() -> Column:
    without_bom = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
    return F.replace(without_bom, F.lit("\r\n"), F.lit("\n"))


def _parse_header(line: Column) -> Column:
    return F.transform(_fields(line), _parse_field)


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and skip the regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _parse_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"("?)', "$1")
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
