"""Building blocks for column expressions that do a whole document's work within its row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Return a column's name as SQL."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_text_sql(name: str) -> str:
    """SQL for a text column in which null is the empty text and bytes that aren't UTF-8 are U+FFFD."""
    return f"coalesce(make_valid_utf8({quoted(name)}), '')"


def sanitize_text(name: str) -> Column:
    """`whole_text_sql` as a column."""
    return expr(sanitize_text_sql(name))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def let(body: str, /, **values: str) -> str:
    """SQL that computes each of `values` once, in order, and then `body`, which uses them by name.

    A value that is merely a column may be inlined into a lambda, and computed for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def cumulative_sql(numbers: str, step: str) -> str:
    """SQL for 0 and then the running result over an array; `step` combines `so_far` with a `number`.

    Appending copies an array, so the work is done in blocks, which keeps it far below quadratic.
    """
    stepped = let(step, so_far="element_at(part, -1)")
    block = f"""aggregate(
        slice(numbers, first_no, width), array(element_at(done, -1)), (part, number) -> array_append(part, {stepped})
    )"""
    blocks = f"""aggregate(
        sequence(1, greatest(size(numbers), 1), width), array(0),
        (done, first_no) -> concat(done, slice({block}, 2, width))
    )"""
    return let(blocks, numbers=numbers, width="int(sqrt(size(numbers))) + 16")
