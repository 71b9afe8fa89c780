"""Drops lines whose template recurs across documents, using a log parser's fixed-depth tree.

As in Drain (He et al., 2017), tokens containing a digit or `@` are masked, each line is routed to a
leaf by its token count and leading tokens, and positions where a leaf's similar lines differ become
`<*>`. Drain does the last step sequentially. This implementation counts each leaf's tokens by
position and then matches lines to the resulting templates, so no leaf is collected into memory and
the result is independent of line order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    split,
    struct,
    xxhash64,
)

from tallystream.llm.expressions import (
    let,
    quoted,
    unique_column_name,
    sanitize_text_sql,
)
from tallystream.operators.columns import with_column_once
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize, stored

WILDCARD = "<*>"

_MASKED_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_DOCUMENT_KEY = ["doc", "digest"]
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template extraction and the recurrence threshold."""

    depth: int = 2
    """Number of leading tokens that determine the leaf. They never become wildcards unless masked."""

    min_percent: int = 70
    """Minimum percentage of a line's tokens, including masked ones, that must match the template."""

    min_documents: int = 10

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 0 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"A template recurs in two documents at least, and keeps some of its tokens: {self}"
            )


@dataclass(frozen=True)
class LineCleaningResult:
    """The result of `drop_recurring_lines`."""

    docs: DataFrame
    """The input rows with cleaned text and, optionally, a count of dropped lines."""

    templates: DataFrame
    """(template, n_documents, n_lines) for each recurring template. A line counts towards only one template."""


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = False,
    keep_emptied: bool = True,
    count_column: str | None = "n_dropped",
    id_column: str = "doc_id",
    text: str = "text",
) -> LineCleaningResult:
    """Remove lines whose template occurs in at least `min_documents` documents.

    A line matches a template in its leaf if at least `min_percent` of their tokens are equal by
    position. It is dropped if it matches any recurring template.

    With `keep_first`, each template's lowest-id document keeps its lines, so heavily duplicated text
    isn't lost entirely. With `keep_emptied=False`, rows left blank by the cleaning are dropped.

    Lines are split on LF and never truncated. Blank lines and null or empty texts are unchanged, and
    a line with no unmasked letters matches only its duplicates. Rows with the same id and text count
    as one document and are cleaned identically; a null id is valid and sorts last. Other columns are
    preserved, but `count_column` is overwritten if it exists. Empty input gives empty output.
    """
    key_exprs = [
        f"coalesce(bigint({quoted(id_column)}), {_MAX_ID})",
        f"xxhash64({quoted(text)})",
    ]
    texts = docs.selectExpr(*key_exprs, sanitize_text_sql(text)).toDF(
        *_DOCUMENT_KEY, "text"
    )

    candidates = _find_candidate_lines(texts, tree)
    templates = Lookup.of(
        _find_recurring_templates(
            _get_shape_tokens(candidates, texts, tree), candidates, tree
        )
    )
    occurrences = templates.select("shape", "template_id").join(candidates, ["shape"])
    template_counts = Lookup.of(_aggregate_template_counts(occurrences))

    lines_to_drop = template_counts.join(occurrences, ["template_id"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            "doc <> first_doc OR digest <> first_digest"
        )
    drops_by_doc = Lookup.of(
        lines_to_drop.groupBy(*_DOCUMENT_KEY).agg(
            collect_set("line_no").alias("line_nos")
        ),
        ["line_nos"],
    )

    *join_keys, line_nos_column = temp_columns = [
        unique_column_name(docs, name) for name in drops_by_doc.rows.columns
    ]
    renamed_drops = drops_by_doc.select(
        *(
            col(old).alias(new)
            for old, new in zip(drops_by_doc.rows.columns, temp_columns)
        )
    )
    docs_with_drops = renamed_drops.join(
        docs.withColumns(dict(zip(join_keys, map(expr, key_exprs)))), join_keys, "left"
    )
    cleaned = docs_with_drops.withColumn(
        text, expr(_remove_lines_sql(quoted(text), line_nos_column))
    )
    if not keep_emptied:
        cleaned = cleaned.filter(
            col(line_nos_column).isNull() | col(quoted(text)).rlike(r"\S")
        )
    if count_column is not None:
        cleaned = cleaned.withColumn(
            count_column, expr(f"bigint(coalesce(array_size({line_nos_column}), 0))")
        )

    template_stats = template_counts.join(
        templates.rows.select("template_id", "template").distinct(), ["template_id"]
    )
    return LineCleaningResult(
        cleaned.drop(*temp_columns),
        template_stats.select("template", "n_documents", "n_lines"),
    )


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line with its masked `tokens`, their hash (`shape`) and its `leaf`."""
    masked_sql = let(
        r"if(masked RLIKE r'\p{L}', masked, line)",
        masked=f"regexp_replace(line, r'{_MASKED_TOKEN}', '{WILDCARD}')",
    )
    tokens_sql = (
        rf"regexp_extract_all(if(line RLIKE '[0-9@]', {masked_sql}, line), r'\S+', 0)"
    )
    has_word = (
        r"exists(tokens, token -> token RLIKE r'\p{L}' AND NOT token RLIKE '[0-9@]')"
    )
    lines = texts.selectExpr(
        *_DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return (
        with_column_once(lines, "tokens", expr(tokens_sql))
        .filter("size(tokens) > 0")
        .selectExpr(
            *_DOCUMENT_KEY,
            "line_no",
            "tokens",
            "xxhash64(tokens) AS shape",
            f"xxhash64(size(tokens), if({has_word}, slice(tokens, 1, {tree.depth}), tokens)) AS leaf",
        )
    )


def _segment_hashes_sql(tree: TemplateTree) -> str:
    """Return SQL that hashes the non-leading `tokens` in k + 1 segments, where k mismatches are allowed.

    By the pigeonhole principle, a line shares at least one whole segment with every template it matches.
    """
    tail_length = f"greatest(size(tokens) - {tree.depth}, 0)"
    num_segments = f"({_max_wildcards_sql('size(tokens)', tree)} + 1)"
    start, stop = (
        f"int(({index}) * {tail_length} DIV {num_segments})"
        for index in ("no", "no + 1")
    )
    hash_sql = f"xxhash64(leaf, no, slice(tokens, {tree.depth + 1} + {start}, {stop} - {start}))"
    return f"transform(sequence(0L, {num_segments} - 1), no -> {hash_sql})"


def _find_candidate_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (doc, digest, line_no, shape) for lines that could match a recurring template.

    A candidate's leaf has at least `min_documents` lines, and another of them shares a segment with it.
    This prefilter removes nearly all prose at the cost of a hash per segment instead of a row per token.
    """
    hash_exprs = ["shape", "leaf", f"{_segment_hashes_sql(tree)} AS stretches"]
    lines = stored(
        _parse_lines(texts, tree).selectExpr(*_DOCUMENT_KEY, "line_no", *hash_exprs)
    )

    def filter_by_key_frequency(min_count: int, df: DataFrame, key: str) -> DataFrame:
        frequent_keys = df.groupBy(key).count().filter(col("count") >= min_count)
        return Lookup.of(frequent_keys.select(key)).join(df, [key], "semi").drop(key)

    frequent_leaf_lines = filter_by_key_frequency(tree.min_documents, lines, "leaf")
    segments = frequent_leaf_lines.withColumn("stretch", explode("stretches")).drop(
        "stretches"
    )
    return materialize(filter_by_key_frequency(2, segments, "stretch").distinct())


def _get_shape_tokens(
    lines: DataFrame, texts: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Re-parse one line per shape and return (shape, leaf, tokens)."""
    examples = (
        lines.dropDuplicates(["shape"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("line_no").alias("line_nos"))
    )
    excerpt_sql = let(
        r"array_join(transform(line_nos, no -> lines[no]), '\n')",
        lines=r"split(text, '\n')",
    )
    excerpts = (
        Lookup.of(examples, ["line_nos"])
        .join(texts, _DOCUMENT_KEY)
        .withColumn("text", expr(excerpt_sql))
    )
    return materialize(
        _parse_lines(excerpts, tree).select("shape", "leaf", "tokens").distinct()
    )


def _find_recurring_templates(
    shapes: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return (shape, template_id, template) for each shape that matches a recurring template.

    Lines that vary at different positions produce different candidate templates. To merge them without
    an all-pairs comparison, each shape picks the best of its own template and the most frequent one
    for each of its segments. A template is recurring if it reaches `min_documents` before or after this
    merge. Unmatched shapes are then compared with every recurring template that shares a segment.
    """
    shape_templates = materialize(_build_candidate_templates(shapes, tree))
    initial_matches = shape_templates.select("shape", "template_id")

    def count_documents(matches: Lookup) -> DataFrame:
        return _aggregate_template_counts(matches.join(lines, ["shape"])).select(
            "template_id", "n_documents"
        )

    def explode_segments(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            *columns, f"explode({_segment_hashes_sql(tree)}) AS stretch"
        )

    distinct_templates = shape_templates.drop("shape").distinct()
    templates = Lookup.of(
        distinct_templates.join(
            count_documents(Lookup.of(initial_matches)), "template_id"
        )
    )
    segment_index = explode_segments(
        templates.rows.withColumn("tokens", split("template", " ")),
        "template_id",
        "n_documents",
    )
    top_templates = Lookup.of(_select_most_frequent_template(segment_index, "stretch"))
    candidates = (
        top_templates.join(explode_segments(shapes, "shape"), ["stretch"])
        .drop("stretch")
        .unionByName(initial_matches)
    )
    best_matches = Lookup.of(
        _select_best_templates(candidates, shapes, templates, tree)
    )

    doc_counts = count_documents(best_matches).union(
        templates.rows.select("template_id", "n_documents")
    )
    recurring_ids = Lookup.of(
        doc_counts.filter(col("n_documents") >= tree.min_documents)
        .select("template_id")
        .distinct()
    )
    recurring_matches = recurring_ids.join(best_matches.rows, ["template_id"], "semi")
    unmatched_segments = explode_segments(
        shapes.join(recurring_matches, "shape", "anti"), "shape"
    )
    candidates = Lookup.of(
        recurring_ids.join(segment_index, ["template_id"], "semi")
    ).join(unmatched_segments, ["stretch"])
    final_matches = materialize(
        recurring_matches.unionByName(
            _select_best_templates(candidates, shapes, templates, tree)
        )
    )
    return templates.select("template_id", "template").join(
        final_matches, ["template_id"]
    )


def _select_best_templates(
    candidates: DataFrame, shapes: DataFrame, templates: Lookup, tree: TemplateTree
) -> DataFrame:
    """Select each shape's most frequent matching template from the (shape, template_id) `candidates`."""
    pairs = candidates.select("shape", "template_id").distinct()
    joined = templates.join(
        pairs.join(shapes.drop("leaf"), "shape"), ["template_id"], same_keys=pairs
    )
    mismatch_count_sql = "size(filter(split(template, ' '), (token, place) -> token <> get(tokens, place)))"
    return _select_most_frequent_template(
        joined.filter(
            f"{mismatch_count_sql} <= {_max_wildcards_sql('size(tokens)', tree)}"
        ),
        "shape",
    )


def _select_most_frequent_template(templates: DataFrame, key: str) -> DataFrame:
    return templates.groupBy(key).agg(
        expr("max(struct(n_documents, template_id)).template_id AS template_id")
    )


def _build_candidate_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (shape, leaf, template, template_id), replacing each shape's rare tokens with wildcards.

    A token's support is the number of shapes in the leaf that have it at that position. With k
    wildcards allowed, the lowest support after skipping the k rarest tokens estimates the number of
    similar shapes. Tokens with at most half that support become wildcards.
    """
    token_positions = shapes.selectExpr(
        "shape", "leaf", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        "shape", "leaf", "place", "token", "xxhash64(leaf, place, token) AS slot"
    )
    support_counts = Lookup.of(
        token_positions.groupBy("slot")
        .agg(count("*").alias("support"))
        .filter("support > 1")
    )
    sorted_tokens_sql = "sort_array(collect_list(struct(place, token, coalesce(support, 1) AS support))) AS tokens"
    template_sql = let(
        f"array_join(transform(tokens, t -> if(2 * t.support > alike, t.token, '{WILDCARD}')), ' ')",
        alike=f"sort_array(tokens.support)[{_max_wildcards_sql('size(tokens)', tree)}]",
    )
    lines = (
        support_counts.join(token_positions, ["slot"], "left")
        .groupBy("shape", "leaf")
        .agg(expr(sorted_tokens_sql))
    )
    templates = lines.selectExpr("shape", "leaf", f"{template_sql} AS template")
    return templates.withColumn("template_id", xxhash64("leaf", "template"))


def _aggregate_template_counts(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy("template_id", *_DOCUMENT_KEY)
        .count()
        .groupBy("template_id")
        .agg(
            count("*").alias("n_documents"),
            F.sum("count").alias("n_lines"),
            F.min(struct(*_DOCUMENT_KEY)).alias("first"),
        )
        .selectExpr(
            "template_id",
            "n_documents",
            "n_lines",
            "first.doc AS first_doc",
            "first.digest AS first_digest",
        )
    )


def _max_wildcards_sql(token_count_sql: str, tree: TemplateTree) -> str:
    return f"int({token_count_sql} * {100 - tree.min_percent}L DIV 100)"


def _remove_lines_sql(text: str, line_nos_column: str) -> str:
    remaining_lines_sql = f"transform(array_except(sequence(0, size(lines) - 1), {line_nos_column}), no -> lines[no])"
    cleaned_sql = let(
        rf"array_join({remaining_lines_sql}, '\n')", lines=rf"split({text}, '\n')"
    )
    return f"if({line_nos_column} IS NULL, {text}, {cleaned_sql})"
