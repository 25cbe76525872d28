"""Strict parsing of CSV lines against an explicit schema, for both batch and streaming queries.

Spark's CSV parser is too lenient: it accepts unclosed quotes, ``+5``, ``1e3`` and excess decimal places, and treats
U+FFFF as a line terminator. Instead, each line is validated with a regex derived from the schema, then split into
fields with a second regex.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

MALFORMED = "malformed"
UNEXPECTED_HEADER = "unexpected_header"
NULL_KEY = "null_key"

# Quotes inside a quoted field are escaped by doubling; leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quotes and the byte order mark are ignored when comparing headers.
_HEADER_STRIP_CHARS = '"\ufeff'

# A string field is either fully quoted, or has no commas and only paired quotes.
# Possessive quantifiers keep matching linear.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_TEXT_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]++(?:"[^",]*+"[^",]*+)*+|)'
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def _build_field_pattern(data_type: DataType) -> str:
    """Build a regex for a field of ``data_type``, which may be empty and may be quoted."""
    if isinstance(data_type, StringType):
        return _TEXT_FIELD_PATTERN
    if isinstance(data_type, DateType):
        value_pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    elif isinstance(data_type, DecimalType) and data_type.scale > 0:
        value_pattern = rf"-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        value_pattern = "-?[0-9]++"
    return f'(?:{value_pattern}|"(?:{value_pattern})?"|)'


def _split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_lines(
    lines: DataFrame, schema: StructType, source_col: str = "line"
) -> DataFrame:
    """Parse ``source_col``, adding one typed column per field of ``schema`` and a ``well_formed`` flag.

    A line is well formed if its quotes are balanced, it has exactly the schema's fields, and each is empty (null) or
    matches its type: a valid ``yyyy-MM-dd`` date, or plain digits within the type's range and scale. Strings are
    left unchanged.
    """
    pattern = (
        r"\A"
        + ",".join(_build_field_pattern(field.dataType) for field in schema)
        + r"\z"
    )
    line, fields = F.col(source_col), F.col("_fields")
    text_cols = {name: f"_{name}_text" for name in schema.names}
    cast_checks = [
        F.col(text_col).isNull() | F.col(name).isNotNull()
        for name, text_col in text_cols.items()
    ]
    return (
        lines.withColumn(
            "_fields", F.when(line.rlike(pattern), _split_raw_fields(line))
        )
        .withColumns(
            {
                text_col: _unquote_field(fields[i])
                for i, text_col in enumerate(text_cols.values())
            }
        )
        .withColumns(
            {
                field.name: F.col(text_cols[field.name]).try_cast(field.dataType)
                for field in schema
            }
        )
        .withColumn("well_formed", reduce(and_, cast_checks, fields.isNotNull()))
        .drop("_fields", *text_cols.values())
    )


def parse_header_layout(header: Column, schema: StructType) -> Column:
    """Parse a header into a struct describing the file's column layout.

    ``width`` is the field count, and ``places`` holds the 1-based position of each schema column, or 0 if missing.
    """
    names = F.transform(
        _split_raw_fields(F.ltrim(header, F.lit("\ufeff"))), _unquote_field
    )
    positions = F.transform(
        F.lit(schema.names), lambda name: F.array_position(names, name).cast("int")
    )
    return F.struct(F.size(names).alias("width"), positions.alias("places"))


def missing_columns(layout: Column, schema: StructType) -> Column:
    """Return the schema columns missing from a :func:`parse_header_layout` result, comma-separated; null if none."""
    missing = F.concat_ws(
        ",",
        *(
            F.when(layout["places"][i] == 0, name)
            for i, name in enumerate(schema.names)
        ),
    )
    return F.when(F.array_contains(layout["places"], 0), missing)


def align_to_schema(line: Column, layout: Column, schema: StructType) -> Column:
    """Rewrite a line with only the schema's fields, in schema order; null if it cannot be aligned using ``layout``."""
    field_count = layout["width"]
    positions = layout["places"]
    fields = _split_raw_fields(line)
    is_aligned = (field_count == len(schema)) & (
        positions == F.sequence(F.lit(1), F.lit(len(schema)))
    )

    def reorder_fields(values: Column) -> Column:
        return F.when(
            F.size(values) == field_count,
            F.array_join(F.transform(positions, lambda pos: values[pos - 1]), ","),
        )

    can_align = ~F.array_contains(positions, 0) & line.rlike(
        rf"\A{_TEXT_FIELD_PATTERN}(?:,{_TEXT_FIELD_PATTERN})*+\z"
    )
    return F.when(is_aligned, line).when(
        can_align, F.transform(F.array(fields), reorder_fields)[0]
    )


def build_header_line(schema: StructType) -> str:
    """Build the expected CSV header line for ``schema``."""
    return ",".join(schema.names)


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether a line lists exactly the schema's column names, in order."""
    return F.translate(line, _HEADER_STRIP_CHARS, "").eqNullSafe(
        build_header_line(schema)
    )


def flag_invalid_lines(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Drop valid headers and empty lines, and add a ``defect`` column that is null for valid lines.

    Lines parsed by header name already have ``missing_columns``; their header is valid if no columns are missing.
    """
    line = F.col("line")
    is_first_line = F.col("line_no").eqNullSafe(1)
    if "missing_columns" in parsed.columns:
        is_valid_header = F.col("missing_columns").isNull()
    else:
        is_valid_header = is_header(line, schema)
        parsed = parsed.withColumn("missing_columns", F.lit(None).cast("string"))
    return (
        parsed.filter(
            ~F.when(is_first_line, is_valid_header).otherwise(line.eqNullSafe(""))
        )
        .withColumn(
            "defect",
            F.when(is_first_line, UNEXPECTED_HEADER).when(
                ~F.col("well_formed"), MALFORMED
            ),
        )
        .drop("well_formed")
    )


def flag_missing_key(lines: DataFrame, key_col: str) -> DataFrame:
    """Set ``defect`` to ``NULL_KEY`` on otherwise valid lines where ``key_col`` is null."""
    return lines.withColumn(
        "defect", F.coalesce("defect", F.when(F.col(key_col).isNull(), NULL_KEY))
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose ``defect`` is null."""
    return lines.filter(F.col("defect").isNull())


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their source location, raw text and rejection reason."""
    quarantine_cols = (
        "line_id",
        "file_name",
        "line_no",
        "line",
        "defect",
        "missing_columns",
    )
    return lines.filter(F.col("defect").isNotNull()).select(*quarantine_cols)
