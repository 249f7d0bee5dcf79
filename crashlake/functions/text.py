"""Lenient parsing of numbers and codes in string columns. Invalid values become null instead of raising errors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Spark's trim only strips ASCII spaces, but the source files also use tabs and non-breaking spaces.
SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?"
# Fast path: nearly all values match these patterns and need no trimming or infinity check, which halves their cost.
_COMMON_INTEGER = r" ?-?[0-9]+"
_COMMON_DECIMAL = r" ?-?[0-9]{1,18}+[.,]?[0-9]{0,18}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def null_unless_full_match(text: Column | str, pattern: str) -> Column:
    """Return the string if it fully matches ``pattern``, otherwise null."""
    return F.when(is_full_match(text, pattern), as_column(text))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the entire string matches ``pattern``, otherwise null."""
    return null_if_empty(F.regexp_extract(text, rf"^(?:{pattern})\z", 1))


def allow_surrounding_whitespace(pattern: str) -> str:
    """Extend ``pattern`` to allow leading and trailing whitespace."""
    return f"{SPACE_PATTERN}*+(?:{pattern}){SPACE_PATTERN}*+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(SPACES))


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``. ``' -1'`` gives -1 and ``'1.5'`` gives null."""
    text = as_column(text)
    digits = F.when(is_full_match(text, _COMMON_INTEGER), text).when(
        is_full_match(text, allow_surrounding_whitespace(_INTEGER)), strip(text)
    )
    return digits.try_cast(data_type)


def to_decimal(text: Column | str) -> Column:
    """Parse a finite double with a decimal point or comma. Unlike a plain cast, this rejects ``'7d'`` and ``'NaN'``."""

    def parse_double(digits: Column | str) -> Column:
        return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")

    fast_path = F.when(is_full_match(text, _COMMON_DECIMAL), parse_double(text))
    return fast_path.when(
        is_full_match(text, allow_surrounding_whitespace(_DECIMAL)),
        finite_or_null(parse_double(strip(text))),
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters. Unlike ``lpad``, this never truncates."""
    return F.concat(F.repeat(F.lit("0"), width - F.length(text)), text)


def decode(
    code: Column | str, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map an integer code to its label, using ``default`` for null and unknown codes."""
    label_map = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.coalesce(
        F.try_element_at(label_map, as_column(code).cast("int")), F.lit(default)
    )
