"""Builders for row-level Spark SQL expression strings, for use in ``selectExpr`` and ``F.expr``."""

from collections.abc import Iterable, Sequence

# Sentinel seed for unseeded players. Any smaller value marks a seeded player.
UNSEEDED = 100


def count_sets(score: str) -> str:
    """Count the sets started, using the score's ASCII hyphens: 0 for a walkover, null for null."""
    return f"(octet_length({score}) - octet_length(replace({score}, '-', '')))"


def parse_date(date_int: str) -> str:
    """Parse an eight-digit ``yyyymmdd`` integer as a date. Invalid values become null."""
    date_str = f"concat_ws('-', {date_int} div 10000, {date_int} div 100 % 100, {date_int} % 100)"
    return f"IF({date_int} BETWEEN 10000000 AND 99999999, try_cast({date_str} AS date), NULL)"


def is_seeded(seed: str) -> str:
    """Check whether the player is seeded in the tournament. The result is never null."""
    return f"coalesce({seed} < {UNSEEDED}, false)"


def encode_outcome(result: str) -> str:
    """Encode a win as 1, a loss as 0 and anything else as null."""
    return f"CASE {result} WHEN 'win' THEN 1D WHEN 'lose' THEN 0D END"


def double(value: float) -> str:
    """Format a value as a full-precision double literal."""
    return f"double('{float(value)!r}')"


def weighted_sum(columns: Sequence[str], weights: Iterable[float]) -> str:
    """Compute the weighted sum of the columns."""
    terms = [
        f"{c} * {double(weight)}" for c, weight in zip(columns, weights, strict=True)
    ]
    return f"({' + '.join(terms)})"


def sum_by_fold(terms: Iterable[str]) -> str:
    """Sum many large expressions with the ``aggregate`` higher-order function.

    Chaining them with ``+`` would make codegen emit a method that exceeds the JVM size limit.
    """
    return f"aggregate(array({', '.join(terms)}), 0D, (so_far, term) -> so_far + term)"


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Compute the squared Euclidean distance between two points, given their coordinates."""
    terms = [f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True)]
    return f"({' + '.join(terms)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"`{column}` IS NOT NULL" for column in columns) + ")"
