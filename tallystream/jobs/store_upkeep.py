"""Keyed store maintenance jobs: upserts, snapshots, version history, format migration and repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallystream.functions.count_records import to_plain_json, to_protobuf
from tallystream.operators import count_writes, keyed_store
from tallystream.operators.joins import Lookup
from tallystream.scratch import cached, materialize
from tallystream.sinks.merges import upsert_by_key
from tallystream.sinks.table import TableSpec
from tallystream.sources.tables import SCHEMAS

KEYED_STORE = TableSpec(
    "keyed_store",
    "row_key STRING, action STRING, has_binary BOOLEAN, proto BINARY, json BINARY",
    upsert_by_key("row_key"),
)
REJECTED_WRITES = TableSpec(
    "rejected_writes",
    f"{SCHEMAS['count_writes']}, reason STRING",
    upsert_by_key("write_id"),
)
LATEST_COUNTS = TableSpec(
    "latest_counts", "out_name STRING, word STRING, count BIGINT, batch_time_ms BIGINT"
)
STORE_HISTORY = TableSpec(
    "store_history",
    "write_id BIGINT, out_name STRING, word STRING, version_no BIGINT, count BIGINT, previous_count BIGINT, "
    "valid_from_ms BIGINT, valid_until_ms BIGINT",
)
PLAIN_JSON_VALUES = TableSpec(
    "plain_json_values",
    "row_key STRING, layout STRING, word STRING, count BIGINT, json STRING",
)
REJECTED_JSON_VALUES = TableSpec(
    "rejected_json_values", "row_key STRING, layout STRING, file_bytes BINARY"
)
REPAIRED_PAIRS = TableSpec(
    "repaired_pairs",
    "row_key STRING, status STRING, word STRING, count BIGINT, proto BINARY, json STRING",
)


def quarantine_invalid_writes(writes: DataFrame, output_dir: str) -> None:
    """Quarantine writes that are not valid count records, with a reason. Rows from previous runs are retained."""
    REJECTED_WRITES.at(writes.sparkSession, output_dir).append(
        count_writes.filter_invalid_writes(writes).distinct()
    )


def apply_writes(writes: DataFrame, files: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the valid writes into the store and return it.

    The first run bootstraps the store from the `store_files` rows in `files`. Later runs update the
    existing store and write only the changed keys. `action` records what this run did to each key.
    """
    store = KEYED_STORE.at(writes.sparkSession, output_dir)
    quarantine_invalid_writes(writes, output_dir)
    if not store.exists():
        store.append(
            keyed_store.upsert(
                keyed_store.pair_files_by_key(files),
                count_writes.get_latest_records(writes),
            )
        )
        return store.read()
    updates = Lookup.of(count_writes.get_latest_records(writes))
    changed = materialize(
        keyed_store.upsert(
            updates.join(store.read(), ["row_key"], "semi"), updates.rows
        )
    )
    store.append(changed)
    actions = changed.select("row_key", "action")
    return (
        store.read()
        .drop("action")
        .join(actions, "row_key", "left")
        .fillna({"action": "kept"})
        .select(changed.columns)
    )


def snapshot_latest_counts(writes: DataFrame, output_dir: str) -> DataFrame:
    """Write each word's latest count to a snapshot table and return it."""
    snapshot = LATEST_COUNTS.at(writes.sparkSession, output_dir)
    snapshot.replace(count_writes.latest_counts(writes))
    return snapshot.read()


def write_history(writes: DataFrame, output_dir: str) -> DataFrame:
    """Write the version history of each word's count to a table and return it."""
    history = STORE_HISTORY.at(writes.sparkSession, output_dir)
    history.replace(count_writes.build_version_history(writes))
    return history.read()


def migrate_json_values(files: DataFrame, output_dir: str) -> DataFrame:
    """Migrate valid JSON values to the plain layout and quarantine the rest with their raw bytes.

    Returns (row_key, layout, word, count) from both tables; `layout` is the detected source layout.
    """
    migrated_table = PLAIN_JSON_VALUES.at(files.sparkSession, output_dir)
    rejected_table = REJECTED_JSON_VALUES.at(files.sparkSession, output_dir)
    is_invalid = col("layout") == "bad"
    with cached(keyed_store.decode_json_files(files)) as decoded:
        rejected_table.replace(decoded.filter(is_invalid))
        migrated_table.replace(
            decoded.filter(~is_invalid).withColumn("json", to_plain_json())
        )
    combined = migrated_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    return combined.select("row_key", "layout", "word", "count")


def repair_pairs(files: DataFrame, output_dir: str) -> DataFrame:
    """Regenerate the protobuf and JSON values for each key with a broken file pair; both are null if unrecoverable."""
    value_cols = {
        "proto": to_protobuf(),
        "json": when(col("word").isNotNull(), to_plain_json()),
    }
    repaired_table = REPAIRED_PAIRS.at(files.sparkSession, output_dir)
    repaired_table.replace(
        keyed_store.recover_file_pairs(files).withColumns(value_cols)
    )
    return repaired_table.read()
