"""Parse raw text lines into typed readings and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wearwatch.functions.series import Series
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import KEYS, RAW_FIELDS, SENSORS, SETTINGS

# Java's \s and \d match ASCII only. Possessive quantifiers keep matching linear on very long fields.
_NUMBER = r"^[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))\z"
_LEADING_WHOLE_NUMBER = r"^\s*+(\d{1,15})(?:\.0)?"

# Above this limit a double cannot represent every integer exactly.
_KEY_LIMIT = 2**53

IS_BLANK = "field_count = 0"
HAS_TOO_MANY_FIELDS = f"field_count > {len(RAW_FIELDS)}"
IS_WELL_FORMED = f"field_count BETWEEN 1 AND {len(RAW_FIELDS)}"


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into raw string columns and add ``field_count``. Missing trailing fields are null."""
    # Exploding a one-element array blocks predicate pushdown, which would evaluate the split again.
    fields_sql = (
        r"explode(array(array_remove(split(coalesce(line_text, ''), r'\s+'), '')))"
    )
    return lines.selectExpr("*", f"{fields_sql} AS _fields").selectExpr(
        *lines.columns,
        "size(_fields) AS field_count",
        *(
            f"get(_fields, {position}) AS {name}"
            for position, name in enumerate(RAW_FIELDS)
        ),
    )


def _parse_number_sql(field: str) -> str:
    """Return SQL that strictly parses a double. Spark's cast alone would accept ``1d`` and ``NaN``."""
    return f"if({field} RLIKE r'{_NUMBER}', try_cast({field} AS DOUBLE), NULL)"


def key_sql(field: str) -> str:
    """Return SQL that parses an engine ID or cycle, truncating decimals. Invalid or out-of-range values become null."""
    in_range = f"abs(try_cast({field} AS DOUBLE)) < {_KEY_LIMIT}"
    return f"try_cast(if({in_range}, {_parse_number_sql(field)}, NULL) AS BIGINT)"


def coerce_types(staged: DataFrame) -> DataFrame:
    """Cast the raw string fields to numeric types. Invalid values become null and never raise an error."""
    value_cols = (*SETTINGS, *SENSORS)
    # Use a single transform: one expression per field generates a method too large for the JVM to compile.
    numbers_sql = f"transform(array({', '.join(value_cols)}), field -> {_parse_number_sql('field')}) AS _numbers"
    typed_exprs = {key: key_sql(key) for key in KEYS} | {
        name: f"_numbers[{i}]" for i, name in enumerate(value_cols)
    }
    return staged.selectExpr("*", numbers_sql).selectExpr(
        *(f"{typed_exprs.get(name, name)} AS {name}" for name in staged.columns)
    )


def match_labels_to_engines(label_lines: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Match the lines of a keyless label file to engines by position, returning ``label_no``, ``engine_id`` and ``rul``.

    The n-th label of a delivery maps to the n-th smallest engine ID in that delivery's test file. Blank lines
    are skipped. An unparseable label keeps its position, so later labels stay aligned.
    """

    def parse_integer_sql(suffix_pattern: str) -> str:
        return f"try_cast(regexp_extract(line_text, r'{_LEADING_WHOLE_NUMBER}{suffix_pattern}') AS BIGINT)"

    def add_label_numbers(df: DataFrame, order_col: str) -> DataFrame:
        return Series.of(df, ["delivery_id"], [order_col]).numbered("label_no").rows

    labels = label_lines.filter(col("line_text").rlike(r"\S")).select(
        "delivery_id",
        "line_id",
        expr(parse_integer_sql(suffix_pattern=r"\s*+\z")).alias("rul"),
    )
    engines = materialize_if_large(
        raw_lines.filter("split = 'test'")
        .select(
            "delivery_id",
            expr(parse_integer_sql(suffix_pattern=r"(?!\S)")).alias("engine_id"),
        )
        .filter("engine_id IS NOT NULL")
        .distinct()
    )
    joined = add_label_numbers(labels, "line_id").join(
        add_label_numbers(engines, "engine_id"), ["delivery_id", "label_no"], "left"
    )
    return joined.select("delivery_id", "label_no", "engine_id", "rul")
