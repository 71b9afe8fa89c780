"""Finds connected members within groups of any size, without materializing all pairs.

A task holds one tile, a bounded subset of a group's members, at a time. It runs a breadth-first
search and emits one link per member. Most groups fit in one tile. Larger groups take two passes:

1. Hash-partition the group into tiles and replicate a few anchor members to all of them. Members
   that reach the same anchor are connected, and the largest such component is the group's core.
   This pass is enough for a group of near duplicates of any size.
2. Compare non-core members with each other and with the core, tile by tile, so no link is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, desc, explode, expr, max_by

from tallystream.llm.tasks import to_record_batches, iter_with_memory_release, rows_of
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize

# Takes a member's index and candidate indices within a tile, and returns a mask of the linked candidates.
IsLinked = Callable[[int, np.ndarray], np.ndarray]
Comparison = Callable[[Sequence], IsLinked]

_ANCHOR_FRACTION = 1 / 8
_LABELS_SCHEMA = pa.schema({"group": pa.int64(), "id": pa.int64(), "other": pa.int64()})


def link_within_groups(
    members: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return (id, other) links that give the same components as an all-pairs comparison within each group.

    `members` is (group, id, weight), where weight is the fraction of a tile that the member occupies.
    `payloads` is (id, payload), and `comparison` builds an `IsLinked` predicate from one tile's payloads.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight")).alias("tiles")
    )
    multi_member_groups = Lookup.of(group_sizes.filter("size > 1").drop("size"))
    candidates = materialize(multi_member_groups.join(members, ["group"]))

    is_anchor = f"tiles > 1 AND pmod(xxhash64(id, 'anchor'), ceil(tiles / {_ANCHOR_FRACTION})) = 0"
    tiled_members = candidates.selectExpr("*", f"{is_anchor} AS is_anchor").withColumn(
        "tile_list",
        expr("if(is_anchor, sequence(0, tiles - 1), array(pmod(xxhash64(id), tiles)))"),
    )
    links = materialize(_search_tiles(tiled_members, payloads, comparison))
    if not multi_member_groups.rows.filter("tiles > 1").isEmpty():
        labels = links.groupBy("group", "id").agg(F.min("other").alias("label"))
        large_groups = candidates.filter("tiles > 1").join(
            labels, ["group", "id"], "left"
        )
        labelled = materialize(
            large_groups.selectExpr(
                "group", "id", "weight", "coalesce(label, id) AS label"
            )
        )
        links = links.union(
            _search_tiles(_assign_blocks(labelled), payloads, comparison)
        )
    return links.drop("group")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Partition each group into outer (non-core) blocks followed by core blocks.

    Each tile pairs an outer block with itself or a later block.
    """
    block_layouts = Lookup.of(
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("label", "weight").alias("core"),
            expr("ceil(sum(weight) - max(weight)) AS outer_blocks"),
            expr("ceil(max(weight)) AS core_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    block_sql = "if(label = core, outer_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), outer_blocks))"
    paired_blocks_sql = (
        "sequence(0, outer_blocks + if(label = core, 0, core_blocks) - 1)"
    )
    tiles_sql = f"transform({paired_blocks_sql}, partner -> greatest(block, partner) * outer_blocks + least(block, partner))"
    with_blocks = block_layouts.join(members, ["group"]).withColumn(
        "block", expr(block_sql)
    )
    return with_blocks.selectExpr(
        "group", "id", "label = core AS is_anchor", f"{tiles_sql} AS tile_list"
    )


def _search_tiles(
    members: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    return (
        members.join(payloads, "id")
        .select(
            "group", explode("tile_list").alias("tile"), "id", "payload", "is_anchor"
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("is_anchor"), "id")
        .drop("is_anchor")
        .mapInArrow(
            lambda batches: to_record_batches(
                _iter_tile_links(batches, comparison), _LABELS_SCHEMA
            ),
            "group BIGINT, id BIGINT, other BIGINT",
        )
    )


def _iter_tile_links(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[tuple[int, int, int]]:
    for (group, _), tile in groupby(
        rows_of(iter_with_memory_release(batches)), itemgetter(0, 1)
    ):
        _, _, ids, payloads = zip(*tile)
        for member, root in _spanning_links(len(ids), comparison(payloads)):
            yield group, ids[member], ids[root]


def _spanning_links(size: int, is_linked: IsLinked) -> Iterator[tuple[int, int]]:
    """Yield a tile's (member, root) index pairs by breadth-first search, skipping visited candidates."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        component, unvisited = [unvisited[0]], unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            linked_mask = is_linked(member, unvisited)
            component += unvisited[linked_mask].tolist()
            unvisited = unvisited[~linked_mask]
        yield from ((member, component[0]) for member in component[1:])
