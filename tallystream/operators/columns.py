"""Helpers for adding derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, when

from tallystream.functions import strict_json
from tallystream.functions.text import try_decode_utf8


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    With `withColumn`, the optimizer inlines the expression into every filter that references the column.
    A generator acts as an optimization barrier, so the value is produced by exploding a single-element array.
    """
    return df.select("*", explode(array(expression)).alias(name))


def with_json_fields(
    df: DataFrame,
    column: str,
    str_fields: Sequence[str],
    int_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse a binary JSON column and add the requested fields as a `fields` struct.

    The struct is null unless the value is exactly one UTF-8 JSON object. Fields that are missing or
    have the wrong type are null.
    """
    text, parsed = col("_text"), col("_parsed")
    values = [
        strict_json.string_field(parsed, text, name).alias(name) for name in str_fields
    ]
    values += [strict_json.as_integer(parsed[name]).alias(name) for name in int_fields]
    fields = when(strict_json.is_object(parsed, text), struct(*values)).alias("fields")
    decoded = df.withColumn("_text", try_decode_utf8(col(column)))
    return with_column_once(
        decoded, "_parsed", strict_json.parse_object(text, str_fields, int_fields)
    ).select(*df.columns, fields)


def explode_runs(df: DataFrame, array_column: str) -> DataFrame:
    """Emit one row per run of equal values in the sorted `array_column`, with `run_start` and `run_length`.

    This groups values within each row, avoiding the shuffle that `groupBy` would require.
    """
    is_boundary = f"n -> NOT get({array_column}, n - 1) <=> get({array_column}, n)"
    with_bounds = with_column_once(
        df, "_bounds", expr(f"filter(sequence(0, size({array_column})), {is_boundary})")
    )
    runs = with_bounds.selectExpr(
        "*", "posexplode(slice(_bounds, 2, size(_bounds))) AS (_run_no, _run_end)"
    )
    return runs.selectExpr(
        *df.columns,
        "_bounds[_run_no] AS run_start",
        "_run_end - _bounds[_run_no] AS run_length",
    )
