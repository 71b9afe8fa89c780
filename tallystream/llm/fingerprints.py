"""Merkle trees over a text's paragraphs and sections, using only built-in SQL functions.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at a
blank paragraph or at one with a low hash (one in eight), so an insertion only changes the sections
around it. The root hashes the sections, which hash their paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallystream.llm.expressions import let, quoted, cumulative_sql, sanitize_text_sql
from tallystream.scratch import materialize

_LOW_HASHES_BELOW = "2"


def merkle_tree(text: str) -> Column:
    """Return a text column's tree: (root, sections: [(hash, paragraphs: [(hash, number, start, end)])]).

    Hashes are hex SHA-256 with a different prefix per level, so roots match if and only if the texts
    do. Paragraphs are numbered from 0, and their offsets are in code points, excluding the line feed.
    Null is treated as an empty text, which has one empty paragraph. Texts are never truncated.
    """
    leaves_sql = """transform(parts, (part, no) -> named_struct(
        'hash', sha2(concat('P', part), 256), 'number', no, 'start', starts[no], 'end', starts[no + 1] - 1
    ))"""
    is_boundary = f"no = 0 OR no = size(parts) OR leaves[no - 1].hash < '{_LOW_HASHES_BELOW}' OR trim(parts[no - 1]) = ''"
    section_sql = let(
        "named_struct('hash', sha2(concat_ws('', 'S', members.hash), 256), 'paragraphs', members)",
        members="slice(leaves, bounds[no - 1] + 1, bounds[no] - bounds[no - 1])",
    )
    tree_sql = let(
        "named_struct('root', sha2(concat_ws('', 'R', sections.hash), 256), 'sections', sections)",
        parts=rf"split({sanitize_text_sql(text)}, '\n')",
        starts=cumulative_sql(
            "transform(parts, part -> length(part) + 1)", "so_far + number"
        ),
        leaves=leaves_sql,
        bounds=f"filter(sequence(0, size(parts)), no -> {is_boundary})",
        sections=f"transform(sequence(1, size(bounds) - 1), no -> {section_sql})",
    )
    return expr(tree_sql)


def fingerprint_documents(
    docs: DataFrame, *, text: str = "text", tree: str = "tree"
) -> DataFrame:
    """Add a column with each row's `merkle_tree`, without a shuffle.

    Preserves all rows, including duplicates, and overwrites the `tree` column if it exists.
    Empty input returns an empty DataFrame.
    """
    return docs.withColumn(tree, merkle_tree(text))


def tree_similarity(tree: str, other_tree: str) -> Column:
    """Return the Jaccard similarity of two tree columns' distinct paragraphs, weighted by character count.

    The result is 1 for equal roots, and also when paragraphs are only reordered or repeated.
    """

    def leaf_keys_sql(name: str) -> str:
        return f"transform(flatten({quoted(name)}.sections.paragraphs), p -> concat(p.end - p.start + 1, ':', p.hash))"

    def weight_sql(leaves_sql: str) -> str:
        return f"aggregate({leaves_sql}, 0L, (total, leaf) -> total + bigint(substring_index(leaf, ':', 1)))"

    jaccard_sql = f"{weight_sql('array_intersect(sides[0], sides[1])')} / {weight_sql('array_union(sides[0], sides[1])')}"
    similarity_sql = let(
        jaccard_sql, sides=f"array({leaf_keys_sql(tree)}, {leaf_keys_sql(other_tree)})"
    )
    return expr(
        f"if({quoted(tree)}.root = {quoted(other_tree)}.root, 1D, {similarity_sql})"
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    *,
    id_column: str = "doc_id",
    tree: str = "tree",
) -> DataFrame:
    """Diff two fingerprinted snapshots and return (doc_id, change, section, paragraph, start, end).

    A paragraph is 'removed' if it has no match in `after`, and 'added' if it has none in `before`.
    Positions refer to the version that contains it. Only trees and sections whose hashes differ are
    exploded. A document that is in only one snapshot is reported as entirely removed or added.
    Duplicate rows count once, and rows with a null id are ignored.
    """

    def get_distinct_versions(snapshot: DataFrame) -> DataFrame:
        trees = snapshot.selectExpr(
            f"{quoted(id_column)} AS doc_id", f"{quoted(tree)}.*"
        ).toDF("doc_id", "hash", "sections")
        return materialize(
            trees.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id", "hash"])
        )

    def find_unmatched(old: DataFrame, new: DataFrame) -> list[DataFrame]:
        join_keys = ["doc_id", "hash"]
        return [
            left.join(right.select(*join_keys).distinct(), join_keys, "anti")
            for left, right in ((old, new), (new, old))
        ]

    sections = [
        materialize(
            trees.selectExpr(
                "doc_id", "posexplode(sections) AS (section, node)"
            ).select("doc_id", "section", "node.*")
        )
        for trees in find_unmatched(
            get_distinct_versions(before), get_distinct_versions(after)
        )
    ]
    paragraphs = [
        df.selectExpr("doc_id", "section", "inline(paragraphs)")
        for df in find_unmatched(*sections)
    ]
    removed, added = (
        df.selectExpr(
            "doc_id",
            f"'{change}' AS change",
            "section",
            "number AS paragraph",
            "start",
            "end",
        )
        for df, change in zip(find_unmatched(*paragraphs), ("removed", "added"))
    )
    return removed.union(added)
