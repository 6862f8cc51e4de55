"""Text normalisation and list-item formatting as JVM-side Column expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the flattened multi-valued columns (chemical and industry-code lists).
LIST_SEPARATOR = " • "

# Doubles in [-2^63, 2^63) truncate to a 64-bit integer without overflow.
_LONG_LOW, _LONG_HIGH = -9.223372036854775808e18, 9.223372036854775808e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_long(q: Column | str) -> Column:
    """Quantity truncated toward zero to a 64-bit integer; NULL for NULL, NaN, infinite or
    out-of-range values (the cast never runs on those, so ANSI mode cannot raise)."""
    q = _col(q)
    usable = ~F.isnan(q) & (q >= F.lit(_LONG_LOW)) & (q < F.lit(_LONG_HIGH))
    return F.when(usable, q.cast("bigint"))


def quantity_item(name: Column | str, quantity: Column | str) -> Column:
    """``name {truncated quantity}``; NULL when the name or a usable quantity is missing, so the
    item drops out of a list aggregation."""
    return F.concat(_col(name), F.lit(" {"), truncate_to_long(quantity).cast("string"), F.lit("}"))


def collapse_spaces(c: Column | str) -> Column:
    """Trim and collapse every run of (Unicode) white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


# Lower-case characters that full Unicode case folding still changes, such as 'ß' to 'ss'.
FOLDED = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c.lower() == c != c.casefold()}


def case_fold(c: Column) -> Column:
    """Full Unicode case folding. ASCII texts are only lower-cased, and only texts that hold one of the ``FOLDED``
    characters are taken apart."""
    lower = F.lower(c)
    table = F.map_from_arrays(F.lit(list(FOLDED)), F.lit(list(FOLDED.values())))
    folded = F.array_join(F.transform(F.split(lower, ""), lambda x: F.coalesce(F.try_element_at(table, x), x)), "")
    return F.when(F.octet_length(c) == F.char_length(c), lower).when(lower.rlike(f"[{''.join(FOLDED)}]"), folded).otherwise(lower)


def normalize_name(c: Column | str) -> Column:
    """Company-name key: trimmed, inner white space collapsed, case-folded; empty becomes NULL."""
    folded = case_fold(collapse_spaces(c))
    return F.when(folded != F.lit(""), folded)


def address_key(c: Column | str) -> Column:
    """Street address key: trimmed, inner white space collapsed, upper-cased."""
    return F.upper(collapse_spaces(c))


def zip5(c: Column | str) -> Column:
    """Five-character ZIP: trimmed, cut at the first '-', left-padded with '0' when shorter."""
    z = F.substring_index(F.trim(_col(c)), "-", 1)
    return F.when(F.length(z) < 5, F.lpad(z, 5, "0")).otherwise(z)
