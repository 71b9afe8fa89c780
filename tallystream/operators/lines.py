"""Split files into numbered lines and tokens. None of these transformations requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from tallystream.functions import text


def split_into_lines(files: DataFrame) -> DataFrame:
    """Return (file_path, line_no, line) for every line of `file_text`, numbered from 1."""
    return _explode_with_position(
        files, ["file_path"], text.lines(col("file_text")), "line"
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with (token_no, token), producing one row per space-separated token."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return _explode_with_position(
        lines, passthrough_cols, text.tokens(col("line")), "token"
    )


def replace_non_alnum(lines: DataFrame) -> DataFrame:
    """Replace all characters in `line` other than ASCII letters and digits with spaces."""
    return lines.withColumn("line", text.blank_non_alnum(col("line")))


def drop_empty(df: DataFrame, column: str = "word") -> DataFrame:
    """Drop rows where `column` is empty or null."""
    return df.filter(col(column) != "")


def filter_contains(lines: DataFrame, keyword: str = text.DEFAULT_KEYWORD) -> DataFrame:
    """Keep rows whose `line` contains `keyword`, ignoring case."""
    return lines.filter(text.contains_ignoring_case(col("line"), keyword))


def _explode_with_position(
    df: DataFrame, passthrough_cols: list[str], array_col: Column, output_name: str
) -> DataFrame:
    exploded = df.select(
        *passthrough_cols, posexplode(array_col).alias("position", output_name)
    )
    return exploded.selectExpr(
        *passthrough_cols, f"position + 1L AS {output_name}_no", output_name
    )
