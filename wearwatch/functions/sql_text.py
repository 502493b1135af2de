"""SQL fragments for expressions that are repeated for every sensor.

A plan with a hundred derived columns is built many times faster from SQL strings than from ``Column`` objects,
where every operator is a call into the JVM.
"""

from collections.abc import Iterable


def double(value: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark would otherwise treat it as larger than any other number."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Return a predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-NaN value to ``low``..``high``. Preserves nulls, which ``greatest`` would skip."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {double(low)}), {double(high)}))"


def weighted_sum(terms: Iterable[tuple[str, float]]) -> str:
    """Return the weighted sum of (expression, weight) pairs as SQL."""
    return " + ".join(f"{value} * {double(weight)}" for value, weight in terms)


def string(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"
