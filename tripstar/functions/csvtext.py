"""CSV text parsing as column expressions, so line parsing stays in the JVM.

A delivered file arrives as line records; these expressions split one line
into fields with CSV quoting and check each field against its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field is a double-quoted run (a doubled quote escapes a quote) or a run
# of non-comma characters; text after a closing quote makes it the latter.  Each match starts at a comma; the line gets one
# leading comma so the first field matches too.  Quantifiers are possessive,
# so long junk lines cannot make the matcher backtrack.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def split_fields(line: Column) -> Column:
    """array<string> of the line's fields, quotes removed and unescaped."""
    return unquoted(raw_fields(line))


def raw_fields(line: Column) -> Column:
    """array<string> of the line's fields as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquoted(fields: Column) -> Column:
    return F.transform(fields, _unquote)


def _is_quoted(field: Column) -> Column:
    return field.rlike(r'^"(?:[^"]++|"")*+"\z')


def has_stray_quote(field: Column) -> Column:
    """True for a field as written that holds a quote but isn't quoted as a whole."""
    return field.contains('"') & ~_is_quoted(field)


def _unquote(field: Column) -> Column:
    quoted = _is_quoted(field)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def header_names(line: Column, quoted: bool = True) -> Column:
    """Normalised header names: byte-order mark, blanks and CR removed, lower
    case.  With ``quoted`` the header is split with CSV quoting, as data
    lines are; otherwise on every comma."""
    clean = F.regexp_replace(strip_line_end(line), r"^\uFEFF", "")
    names = split_fields(clean) if quoted else F.split(clean, ",", -1)
    return F.transform(names, lambda name: F.lower(F.trim(name)))


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """The field's value: null for an empty or unparsable field.  Text must
    parse as ``data_type`` exactly, without trimming."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), text.try_cast(data_type))
    return F.when(text != "", text)


def field_ok(text: Column, value: Column) -> Column:
    """True when a field is empty (null) or its text parsed."""
    return text.isNull() | (text == "") | value.isNotNull()
