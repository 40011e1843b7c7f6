"""DuckDB SQL builders for parsing values, shared by the ``*_sql`` modules.

Those modules are simple reference implementations of each job with its default settings, run
against views named after the feeds. They are used only in tests, to verify job output.
"""

BUILT_AT_LOCAL = "TIMESTAMP '2026-10-21 07:30:00'"
IN_CITY = "(longitude BETWEEN -124 AND -122 AND latitude BETWEEN 45 AND 46)"


def number(text: str) -> str:
    """Return SQL that parses a finite decimal number as a double, or NULL if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def whole(text: str, data_type: str = "INT") -> str:
    """Return SQL that parses a number as an integer, rounding half away from zero."""
    return f"try_cast(round({number(text)}) AS {data_type})"


def nan_to_null_sql(coordinate: str) -> str:
    """Return SQL that replaces NaN with NULL."""
    return f"if(isnan({coordinate}), NULL, {coordinate})"


def day(text: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, or NULL if invalid."""
    is_iso_date = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"if({is_iso_date}, try_cast({text} AS DATE), NULL)"


def valid_millis_sql(millis: str) -> str:
    """Return SQL that nulls out epoch milliseconds outside the years 1 to 9999."""
    return f"if({millis} BETWEEN -62135596800000 AND 253402300799999, {millis}, NULL)"


def local_timestamp_sql(millis: str, timezone: str = "America/Los_Angeles") -> str:
    """Return SQL that converts epoch milliseconds to a local timestamp truncated to seconds."""
    return f"timezone('{timezone}', to_timestamp(floor({valid_millis_sql(millis)} / 1000)))"


def strip(text: str) -> str:
    """Return SQL that removes leading and trailing whitespace."""
    whitespace = r"[\s\v\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def rounded_ratio_sql(numerator: str, denominator: str | int, digits: int) -> str:
    """Return SQL that divides an integer by a positive integer, rounding half away from zero.

    Rounding uses integer arithmetic to avoid floating-point error.
    """
    num = f"({numerator})::HUGEINT"
    den = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**digits
    return (
        f"(sign({num}) * ((2 * abs({num}) * {scale} + {den}) // (2 * {den})) / {scale})"
    )


def total(column: str, digits: int, per: str | int = 1) -> str:
    """Return SQL that sums a double column as integer billionths, divides by ``per`` and rounds."""
    billionths = f"({column}::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT"
    return rounded_ratio_sql(
        f"sum({billionths})", f"{per} * 1000000000::HUGEINT", digits
    )


def mean(column: str, digits: int) -> str:
    """Return SQL for the exact mean of a column, rounded to ``digits`` decimal places."""
    return total(column, digits, f"count({column})")


def attribute(name: str) -> str:
    """Return SQL that extracts an attribute from a ``features`` row as text."""
    return f"(feature ->> '$.attributes.{name}')"


POINT_COLUMNS_SQL = f"""{number("(feature ->> '$.geometry.x')")} AS longitude,
       {number("(feature ->> '$.geometry.y')")} AS latitude"""

PAGES_SQL = """
SELECT page_id, layer, page,
       if(json_type(page, '$.features') = 'ARRAY', json_extract(page, '$.features[*]'), NULL)
           AS features
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS page FROM layer_pages)
"""


def features(layer: str | None = None) -> str:
    """Return a subquery with one row per JSON ``feature``, optionally filtered by layer."""
    return f"""(
    SELECT page_id, layer, generate_subscripts(features, 1)::INT AS feature_no,
           unnest(features) AS feature
    FROM ({PAGES_SQL}) {f"WHERE layer = '{layer}'" if layer else ""})"""


def csv_lines_sql(files: str, header_line: int = 1, heading: str = "h") -> str:
    """Return a subquery with ``line_no``, ``fields`` and ``header`` for each CSV data line."""

    def split_fields(line: str) -> str:
        return f"""list_transform(
            regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''))"""

    return rf"""(
    SELECT *, {split_fields("line")} AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *,
                   list_transform({split_fields(f"lines[{header_line}]")}, lambda h: {heading}) AS header
            FROM (
                SELECT * EXCLUDE (content),
                       list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'),
                                   lambda l: l <> '') AS lines
                FROM {files})))
    WHERE line_no > {header_line})"""


def csv_field_sql(name: str) -> str:
    """Return SQL that selects a field from a ``csv_lines_sql`` row by header name."""
    return f"fields[list_position(header, '{name}')]"


def top_n_sql(query: str, order_by: str, limit: int) -> str:
    """Return SQL for the top ``limit`` rows, with their rank as the first column, ``place``."""
    return f"""
SELECT row_number() OVER (ORDER BY {order_by})::INT AS place, * FROM ({query}) QUALIFY place <= {limit}
"""
