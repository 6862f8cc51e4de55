"""Roll-ups of child rows into one delimited string per group.

Order is part of the aggregate (``listagg ... WITHIN GROUP``), not a sort before ``groupBy``: a
shuffle does not preserve row order. Both aggregates are two-phase (partial per map task, merged
after the shuffle), so a hot group key is pre-aggregated before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantrisk.functions.text import LIST_SEPARATOR


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ordered_list(item: str, order_by: list[tuple[str, bool]], sep: str = LIST_SEPARATOR) -> Column:
    """Items joined with ``sep`` in the given order; duplicates kept, NULL items skipped, NULL
    when no item remains. ``order_by`` holds (column, descending) pairs of column names."""
    order = ", ".join(f"`{c}` {'DESC NULLS LAST' if desc else 'ASC NULLS FIRST'}" for c, desc in order_by)
    return F.expr(f"listagg(`{item}`, {_sql_string(sep)}) WITHIN GROUP (ORDER BY {order})")


def distinct_sorted_list(item: str, sep: str = LIST_SEPARATOR) -> Column:
    """Distinct non-NULL values joined with ``sep`` in ascending byte order; NULL when none.
    A set per group is merged map-side, which keeps one shuffle (a DISTINCT list aggregate
    would add a second shuffle on the (group, value) pair)."""
    values = F.array_sort(F.collect_set(F.col(item)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
