"""Round doubles the way numerical libraries do: scale, round to an integer, scale back.

Spark's ``round`` and ``bround`` go through the value's decimal string, which is slower and breaks ties
differently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import rint


def round_half_even(value: Column, decimals: int) -> Column:
    """Round with ties to even: 1/32 to four decimal places is 0.0312. Used for stored features."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_half_away(value: str, decimals: int = 0) -> str:
    """Return a SQL expression that rounds ties away from zero: 2.5 becomes 3. Used for reported figures."""
    scaled = f"({value}) * {10**decimals}D"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return f"(if({is_tie}, {scaled} + signum({scaled}) / 2, rint({scaled})) / {10**decimals}D)"
