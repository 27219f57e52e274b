"""Render doubles the way Java prints them, with Spark built-in functions only.

Java's ``Double.toString`` writes a value plainly with at least one fraction
digit when 0.001 <= |x| < 10^7 (``2.0``, ``0.00193675``) and otherwise as a
mantissa, ``E`` and exponent (``6.0E8``, ``2.38425E-7``).  Spark's cast from
double to string produces exactly that layout.  Older JVMs occasionally print
one or two digits more than the shortest string that reads back to the same
value; :func:`java_double_text` detects that case by checking whether one digit
fewer still round-trips and, only then, searches for the shortest digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 17


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+", "")
    return F.length(F.regexp_replace(digits, r"0+$", ""))


def _scientific(x: Column, digits: int) -> Column:
    """``x`` rounded to ``digits`` significant digits, as ``d.ddde+XX``."""
    return F.format_string(f"%.{digits - 1}e", x)


def _round_trips(x: Column, digits: int) -> Column:
    return _scientific(x, digits).cast("double") == x


def _layout(sci: Column, x: Column) -> Column:
    """Re-render a ``d.ddde+XX`` string in Java's layout."""
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    lead = F.regexp_extract(sci, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(sci, pattern, 3), r"0+$", "")
    exp = F.regexp_extract(sci, pattern, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    int_len = exp + F.lit(1)
    plain_nonneg = F.concat(
        F.when(n <= int_len, F.rpad(digits, int_len, "0")).otherwise(digits.substr(F.lit(1), int_len)),
        F.lit("."),
        F.when(n <= int_len, F.lit("0")).otherwise(digits.substr(int_len + F.lit(1), F.lit(10**6))),
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    plain = F.concat(sign, F.when(exp >= 0, plain_nonneg).otherwise(plain_neg))
    scientific = F.concat(
        sign,
        lead,
        F.lit("."),
        F.when(frac == "", F.lit("0")).otherwise(frac),
        F.lit("E"),
        exp.cast("string"),
    )
    ax = F.abs(x)
    return F.when((ax >= F.lit(1e-3)) & (ax < F.lit(1e7)), plain).otherwise(scientific)


def _shortest_layout(v: Column) -> Column:
    """Shortest round-trip digits of ``v`` in Java's layout (slow path)."""
    sci = F.coalesce(*[F.when(_round_trips(v, d), _scientific(v, d)) for d in range(1, _MAX_DIGITS + 1)])
    # Bind the chosen digits once through a lambda so they are not recomputed.
    return F.transform(F.array(sci), lambda s: _layout(s, v))[0]


def java_double_text(x: Column) -> Column:
    """Shortest round-trip text of a double in Java's layout (``NaN`` as NaN).

    The common path is a single cast; the digit search runs only for values
    where Java printed 16 or more digits and one digit fewer still reads back.
    """
    x = x.cast("double")
    text = x.cast("string")
    n = _significant_digits(text)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x != F.lit(0.0))
    shorter_ok = F.coalesce(
        *[F.when(n == d, _round_trips(x, d - 1)) for d in range(16, _MAX_DIGITS + 2)],
        F.lit(False),
    )
    rare = F.transform(F.array(x), _shortest_layout)[0]
    # Fewer than 17 characters cannot hold 16 significant digits and a point:
    # most values stop at this check, before any digit counting.
    return F.when(F.length(text) < 17, text).when(finite & (n >= 16) & shorter_ok, rare).otherwise(text)


def java_vector_text(values: Sequence[Column]) -> Column:
    """``[v1,v2,...]`` with each double in Java's layout and no spaces."""
    # One copy of the formatting expression, applied to each element.
    texts = F.transform(F.array(*[v.cast("double") for v in values]), java_double_text)
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))
