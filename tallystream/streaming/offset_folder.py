"""Maintain an offset folder for a running stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystream.operators import ledger as ledgers
from tallystream.operators import offset_folder
from tallystream.operators.batches import with_batch_time
from tallystream.operators.joins import Lookup
from tallystream.operators.messages import RECORD_KEY
from tallystream.scratch import materialize
from tallystream.sinks.merges import replace_by_group, upsert_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming.job import StreamJob

OFFSET_FOLDER = TableSpec(
    "offset_folder", "file_path STRING, file_text STRING", upsert_by_key("file_path")
)
SEEN_RANGES = TableSpec("seen_ranges", SCHEMAS["offset_ledger"], ledgers.widen_ranges)
# Each topic's latest batch, plus all earlier batches collapsed into one. In-order micro-batches need no other state.
_CURRENT_RANGES = TableSpec(
    "standing_ranges", SCHEMAS["offset_ledger"], replace_by_group("topic")
)

_SENTINEL_BATCH_TIME_MS = -(2**62)


class OffsetFolderJob(StreamJob):
    """Maintains one checkpoint per topic and batch, and one commit marker per topic, in `folder`."""

    def __init__(self, spark: SparkSession, output: str, name: str = "offset_folder"):
        super().__init__(spark, output, name)
        self.folder = self.keep(OFFSET_FOLDER)
        self._seen = self.keep(SEEN_RANGES)
        self._standing = self.keep(_CURRENT_RANGES)

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_batch_time(records).select(*RECORD_KEY, "batch_time_ms")

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        new_ranges = materialize(ledgers.offset_ranges(micro_batch))
        self._seen.append(new_ranges, token)
        affected_ranges = materialize(self._affected_ranges(new_ranges))
        contiguous_ranges = offset_folder.make_ranges_contiguous(
            self.with_start(affected_ranges)
        ).filter(f"batch_time_ms <> {_SENTINEL_BATCH_TIME_MS}")
        markers = ledgers.get_latest_batch_markers(affected_ranges)
        self.commit(
            micro_batch,
            offset_folder.to_checkpoint_files(contiguous_ranges),
            offset_folder.to_marker_files(markers),
            token,
        )
        self._standing.append(
            _collapse_ranges(
                affected_ranges, Lookup.of(markers.toDF("topic", "since_ms"))
            ),
            token,
        )

    def with_start(self, ranges: DataFrame) -> DataFrame:
        """Add each partition's starting offset to `ranges`. A no-op here, as this job has no starting offsets."""
        return ranges

    def commit(
        self,
        micro_batch: DataFrame,
        checkpoints: DataFrame,
        markers: DataFrame,
        token: str,
    ) -> None:
        """Write the files changed by a micro-batch: checkpoints first, then markers."""
        self.folder.append(checkpoints, f"{token}-checkpoints")
        self.folder.append(markers, f"{token}-markers")

    def positions(self) -> DataFrame:
        """Read the folder as a restart would: (topic, partition_id, next_offset)."""
        return offset_folder.get_committed_positions(
            offset_folder.resolve_marker_checkpoints(self.folder.read())
        )

    def _affected_ranges(self, new_ranges: DataFrame) -> DataFrame:
        """Return the ranges whose checkpoints change, from each topic's earliest batch in `new_ranges` onward.

        Earlier batches are collapsed into one that holds each partition's previous position. The full
        history is read only when records arrive for a batch older than their topic's latest.
        """
        if not self._standing.exists():
            return new_ranges
        cutoffs = Lookup.of(
            new_ranges.groupBy("topic").agg(F.min("batch_time_ms").alias("since_ms"))
        )
        current_ranges = self._standing.read()
        is_in_order = (
            cutoffs.join(current_ranges, ["topic"])
            .filter("since_ms < batch_time_ms")
            .isEmpty()
        )
        return _collapse_ranges(
            (
                current_ranges.unionByName(new_ranges)
                if is_in_order
                else self._seen.read()
            ),
            cutoffs,
        )


def positions_to_empty_ranges(positions: DataFrame) -> DataFrame:
    """Turn (topic, partition_id, next_offset) into empty ledger rows of a batch before all others."""
    return positions.selectExpr(
        f"{_SENTINEL_BATCH_TIME_MS} AS batch_time_ms",
        *ledgers.PARTITION_KEY,
        "next_offset AS from_offset",
        "next_offset AS until_offset",
    )


def _collapse_ranges(ranges: DataFrame, cutoffs: Lookup) -> DataFrame:
    collapsed_batch_time = expr(
        f"if(batch_time_ms < since_ms, {_SENTINEL_BATCH_TIME_MS}, batch_time_ms)"
    )
    return ledgers.widen_ranges(
        cutoffs.join(ranges, ["topic"]).withColumn(
            "batch_time_ms", collapsed_batch_time
        )
    )
