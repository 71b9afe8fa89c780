"""Near-duplicate detection with MinHash LSH.

All texts are sketched in one pass. Texts with identical shingle sets are linked immediately and reduced
to one representative. Those that share an LSH bucket and pass the signature check form candidate groups;
only their texts are re-read and verified on full shingle sets. Both comparisons run in bounded tiles,
with no limit on group size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, explode, lit

from tallystream.llm.components import star_components
from tallystream.llm.expressions import quoted, unique_column_name, sanitize_text
from tallystream.llm.group_links import link_within_groups
from tallystream.llm.shingles import (
    SKETCH_COLUMNS,
    SimilarityConfig,
    compare_signatures,
)
from tallystream.operators.joins import Lookup
from tallystream.operators.ordered import top_per_group
from tallystream.scratch import stored

TILE_ROWS = 1024
TILE_BYTES = 4 * 1024 * 1024


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for each row.

    A component is identified by its minimum id, and that document is marked `kept`. Texts are never
    truncated. Texts that are null or have no words are never linked. Neither are rows with a null id,
    which get a null component and are kept. Rows that share an id count as one document, with the
    links of all their texts. Other columns are ignored, and empty input returns an empty DataFrame.
    `tile_rows` limits how many rows a task compares at once and doesn't affect the result.
    """
    texts = docs.select(
        col(quoted(id_column)).cast("bigint").alias("id"),
        sanitize_text(text).alias("text"),
    )
    sketches = stored(texts.mapInArrow(config.sketch, SKETCH_COLUMNS))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")

    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("other"), count("*").alias("copies")
    )
    with_canonical_id = Lookup.of(
        digest_groups.filter("copies > 1").drop("copies")
    ).join(valid_sketches, ["digest"], "left")
    unique_sketches = stored(
        with_canonical_id.filter("other IS NULL OR other = id").dropDuplicates(
            ["digest"]
        )
    )

    candidate_groups = _find_candidate_groups(unique_sketches, config, tile_rows)
    links = _verify_candidate_links(candidate_groups, texts, config, tile_rows).union(
        with_canonical_id.select("id", "other")
    )
    return (
        Lookup.of(star_components(links))
        .join(sketches.select("id", "n_shingles"), ["id"], "left")
        .selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(root, id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per `group_near_duplicates` component, keeping all rows with a null id.

    Retained rows are unchanged. If several rows share a retained id, the one whose text sorts first is kept.
    """
    join_key = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "rank")
    groups = group_near_duplicates(docs, config, id_column=id_column, text=text).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy(col("doc_id").alias(join_key)).agg(
        count("*").alias("copies"), every("kept").alias("kept")
    )
    duplicate_ids = Lookup.of(id_stats.filter("copies > 1 OR NOT kept"))

    keyed_docs = docs.withColumn(join_key, col(quoted(id_column)).cast("bigint"))
    deduplicated = duplicate_ids.select(join_key).join(keyed_docs, [join_key], "anti")
    if not duplicate_ids.rows.filter("kept").isEmpty():
        same_id_docs = Lookup.of(
            duplicate_ids.rows.filter("kept").select(join_key)
        ).join(keyed_docs, [join_key], "semi")
        deduplicated = deduplicated.unionByName(
            top_per_group(
                same_id_docs, [join_key], [quoted(text)], 1, rank_column
            ).drop(rank_column)
        )
    return deduplicated.drop(join_key)


def _find_candidate_groups(
    sketches: DataFrame, config: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return (id, group) for documents linked to at least one other by MinHash signature."""
    buckets = sketches.select(
        explode("buckets").alias("group"), "id", lit(1 / tile_rows).alias("weight")
    )
    signatures = sketches.select("id", col("signature").alias("payload"))
    components = star_components(
        link_within_groups(
            buckets, signatures, partial(compare_signatures, config.min_agreement)
        )
    )
    return components.union(
        components.selectExpr("root AS id", "root").distinct()
    ).toDF("id", "group")


def _verify_candidate_links(
    candidate_groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    weight_sql = f"least(greatest(1D / {tile_rows}, octet_length(text) / {TILE_BYTES}), 1) AS weight"
    candidates = Lookup.of(candidate_groups).join(texts, ["id"]).distinct()
    members = stored(
        candidates.selectExpr("group", "id", weight_sql, "text AS payload")
    )
    return link_within_groups(
        members.drop("payload"), members.select("id", "payload"), config.compare_texts
    )
