"""Column expressions for feature vectors: parsing and rounding to symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in descriptor files: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Values of a descriptor line are separated by runs of white space.
VALUE_PATTERN = r"[^ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_tokens(line: Column | str) -> Column:
    """White-space separated tokens of a descriptor line; blanks at the ends ignored."""
    return F.regexp_extract_all(_col(line), F.lit(VALUE_PATTERN), 0)


def all_decimal(tokens: Column | str) -> Column:
    """True when every token of the array reads as a decimal number."""
    return F.forall(_col(tokens), lambda t: t.rlike(DECIMAL_PATTERN))


def to_doubles(tokens: Column | str) -> Column:
    """Cast an array of decimal tokens to ``array<double>``; other tokens give null.

    Spark may evaluate this before a filter that keeps only decimal tokens, so a token that
    is no number must not raise an error.
    """
    return _col(tokens).try_cast("array<double>")


def round_symbol(x: Column | str, decimals: int = 2) -> Column:
    """Symbol of one value: ``rint(x * 10^d) / 10^d`` printed as Java prints a double.

    ``rint`` rounds half to even on the binary product, so 0.125 gives 0.12 and
    1.015 gives 1.01.  The result is a string key, so -0.0 and 0.0 stay apart
    and whole numbers print as ``1.0``.
    """
    scale = float(10**decimals)
    return (F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)).cast("string")


def quantize(features: Column | str, decimals: int = 2) -> Column:
    """Array of symbols for an array of numbers, same length and order."""
    return F.transform(_col(features), lambda x: round_symbol(x, decimals))


def adjacent_ngrams(symbols: Column | str, width: int = 3) -> Column:
    """All runs of ``width`` adjacent symbols joined by single spaces, in order.

    An array shorter than ``width`` gives an empty array.
    """
    s = _col(symbols)
    n = F.size(s) - F.lit(width) + F.lit(1)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice(s, i, width), " "))
    return F.when(F.size(s) >= width, runs).otherwise(F.array().cast("array<string>"))
