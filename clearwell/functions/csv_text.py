"""Column expressions for decoding raw CSV lines and splitting them into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"

# Maps bytes to characters one-to-one. Commas and quotes have the same byte values in UTF-8 and
# Windows-1252, so a line can be split with this charset before its actual encoding is known.
BYTE_CHARSET = "ISO-8859-1"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'{_OPEN_QUOTED_FIELD_PATTERN}"'

# Spark does not support Windows-1252, so map the bytes where it differs from Latin-1.
_WINDOWS_CHARACTERS = {
    chr(byte): character
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode(WINDOWS_1252, errors="ignore"))
}


def has_byte_order_mark(line: Column) -> Column:
    """Return whether ``line`` starts with the UTF-8 byte-order mark."""
    return F.startswith(line, F.lit(_BYTE_ORDER_MARK))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte-order mark from ``line``, if present."""
    stripped = F.substr(line, F.lit(len(_BYTE_ORDER_MARK) + 1))
    return F.when(has_byte_order_mark(line), stripped).otherwise(line)


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return from ``line``, if present."""
    stripped = F.substr(line, F.lit(1), F.length(line) - 1)
    return F.when(F.endswith(line, F.lit(b"\r")), stripped).otherwise(line)


def is_utf8(data: Column) -> Column:
    """Return whether ``data`` is valid UTF-8."""
    return F.is_valid_utf8(data.cast("string"))


def is_ascii(data: Column) -> Column:
    """Return whether ``data`` is ASCII: one byte per character, with no byte above 127."""
    return is_utf8(data) & (F.length(data.cast("string")) == F.length(data))


def decode(data: Column, encoding: Column) -> Column:
    """Decode ``data`` as UTF-8 or Windows-1252, depending on ``encoding``."""
    return F.when(encoding == UTF_8, data.cast("string")).otherwise(
        decode_windows(data)
    )


def decode_windows(data: Column) -> Column:
    """Decode ``data`` as Windows-1252."""
    return F.translate(
        F.decode(data, BYTE_CHARSET),
        "".join(_WINDOWS_CHARACTERS),
        "".join(_WINDOWS_CHARACTERS.values()),
    )


def split_fields(text: Column) -> Column:
    """Split a CSV line into any number of unquoted fields; ``from_csv`` would need a schema."""
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")),
        F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"),
        F.lit(1),
    )
    return F.transform(fields, _unquote)


def count_fields(line: Column) -> Column:
    """Count the fields in an undecoded CSV line."""
    without_quoted_fields = F.regexp_replace(
        F.concat(F.lit(","), line.cast("string")), f",{_QUOTED_FIELD_PATTERN}", ","
    )
    return F.size(F.split(without_quoted_fields, ",")) - 1


def ends_inside_quotes(line: Column) -> Column:
    """Return whether ``line`` ends with an unterminated quoted field.

    A field is quoted only if it starts with a quote, so ``5" pipe`` does not count.
    """
    text = line.cast("string")
    complete_field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,'
    return text.contains('"') & text.rlike(
        rf"\A(?:{complete_field_pattern})*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(is_quoted, unquoted).otherwise(field)
