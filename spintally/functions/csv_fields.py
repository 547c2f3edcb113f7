"""Column expressions for parsing single-line CSV records.

Spark's CSV reader applies one column order to every file. Landed files have different headers, so lines are
split with these expressions and each field is looked up by its position in the source file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A quoted or unquoted field and its trailing comma. Possessive quantifiers keep matching linear on very long fields.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending. Other carriage returns are preserved."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving their quotes. Commas inside quotes are not treated as delimiters."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from ``field`` and unescape doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) >= 2)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_header(header: Column) -> Column:
    return transform(split_fields(header), unquote)


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is empty or the position is 0 or out of range."""
    return nullif(unquote(get(fields, position.cast("int") - 1)), lit(""))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation. Return null on invalid input."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp. Return null on invalid input."""
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the SQL type ``data_type``. Malformed values become null instead of failing the job."""
    parsers = {
        "bigint": parse_integer,
        "double": parse_number,
        "timestamp_ntz": parse_time,
    }
    return parsers[data_type](text) if data_type in parsers else text
