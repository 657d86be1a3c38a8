"""Item-list expressions: splitting raw lists, relabelling ids, printing and parsing lists.

Every helper returns a ``Column`` built from Spark's built-in and higher-order functions,
so it stays in whole-stage generated code or at least inside the JVM; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed list of integers as stored rule files write it: "[1, 2]", "[1,2]", "[ 7 ]".
INT_LIST_PATTERN = r"^\[ *-?[0-9]+( *, *-?[0-9]+)* *\]\z"

# A plain decimal number: digits with an optional point and exponent, no NaN or Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_tokens(text: Column | str, sep: str) -> Column:
    """Split on a literal separator, trim spaces from each token and drop empty tokens.

    Keeps order and repeats.  A null text gives null; an empty text gives an empty array.
    """
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(col, _regex_literal(sep), -1)
    return F.filter(F.transform(parts, lambda t: F.trim(t)), lambda t: t != F.lit(""))


def strip_prefix(value: Column, prefix: str) -> Column:
    """Remove a leading ``prefix`` from a string column; other values pass unchanged."""
    if not prefix:
        return value
    return F.when(value.startswith(prefix), F.substring(value, len(prefix) + 1, 1 << 30)).otherwise(value)


# Separator for joining labels; no readable label holds it.
_SEP = "\u0001"


def numbers_from_labels(labels: Column, prefix: str, distinct: bool = True) -> Column:
    """Map labels such as ``f-12`` to sorted integers ``12``; any other label is an error.

    One regex checks the joined labels, so the conversion is a native array cast.
    """
    joined = F.array_join(labels, _SEP)
    well_formed = joined.rlike(f"^({_re(prefix)}[0-9]++({_SEP}{_re(prefix)}[0-9]++)*+)?\\z")
    read = F.array_compact(F.split(F.regexp_replace(joined, _re(prefix), ""), _SEP, -1).try_cast("array<bigint>"))
    unreadable = F.raise_error(F.concat(F.lit(f"not labels of '{prefix}' and a number: "), F.array_join(labels, " ")))
    nums = F.when(labels.isNull() | (well_formed & (F.size(read) == F.size(labels))), read).otherwise(unreadable)
    if distinct:
        nums = F.array_distinct(nums)
    return F.sort_array(nums)


def _re(literal: str) -> str:
    return _regex_literal(literal)


def label_list(numbers: Column, prefix: str) -> Column:
    """Turn sorted integers into text labels ``prefix + n``, keeping their numeric order."""
    return F.transform(numbers, lambda x: F.concat(F.lit(prefix), x.cast("string")))


def render_int_list(numbers: Column) -> Column:
    """Print integers as ``[1, 2]``: bracketed, joined by comma and space."""
    return F.concat(F.lit("["), F.array_join(F.transform(numbers, lambda x: x.cast("string")), ", "), F.lit("]"))


def parse_int_list(text: Column) -> Column:
    """Parse a bracketed integer list into an ascending ``array<bigint>``, repeats kept.

    Gives null when the text does not match the list grammar or a number overflows.
    """
    inner = F.regexp_replace(text, r"[\[\] ]", "")
    nums = F.transform(F.split(inner, ",", -1), lambda x: x.try_cast("bigint"))
    parsed = F.when(F.exists(nums, lambda x: x.isNull()), F.lit(None)).otherwise(F.sort_array(nums))
    return F.when(text.rlike(INT_LIST_PATTERN), parsed)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number into a finite double, else null."""
    value = F.when(F.trim(text).rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def render_double(value: Column) -> Column:
    """Print a double as the shortest decimal that reads back to it, never in exponent form.

    Spark prints doubles with the fewest digits that round-trip but switches to ``1.5E-4``
    style outside ``[1e-3, 1e7)``; that form is rewritten by moving the decimal point.
    """
    s = value.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(unsigned, r"\.", "")
    point = F.instr(unsigned, ".") - 1 + exponent
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.lit(1 << 30))))
    )
    trimmed = F.regexp_replace(shifted, r"(\.[0-9]*?)0+$", "$1")
    trimmed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    signed = F.when(negative, F.concat(F.lit("-"), trimmed)).otherwise(trimmed)
    return F.when(s.contains("E"), signed).otherwise(s)


def drop_one_subsets(itemset: Column) -> Column:
    """The distinct multisets obtained by dropping one element of a sorted array."""
    n = F.size(itemset)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.concat(F.slice(itemset, 1, i), F.slice(itemset, i + 2, n)))
    )


def nonempty_subsets(values: Column) -> Column:
    """All non-empty subsets of an array of distinct numbers, each in the array's order."""
    none = F.array(F.array().cast("array<bigint>"))
    subsets = F.aggregate(values, none, lambda acc, x: F.concat(acc, F.transform(acc, lambda s: F.concat(s, F.array(x)))))
    return F.filter(subsets, lambda s: F.size(s) > 0)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
