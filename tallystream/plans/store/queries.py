"""Queries over `count_writes` and `store_files`."""

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import store_upkeep
from tallystream.operators import count_writes, counts, keyed_store
from tallystream.scratch import resolve_output_folder
from tallystream.sources.tables import read_table


def initial_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the count writes by the first character of their word.

    One row per initial, with its number of writes and the sum of `tally`. Writes with a missing `word`
    or `tally` are skipped.
    """
    return counts.initial_stats(
        _read_count_writes(spark, tables).withColumnRenamed("tally", "count")
    )


def encode_protobuf(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serialize each write to its protobuf store value.

    Writes with a missing `word`, or a `tally` that is not between 0 and 2^31 - 1, are quarantined and
    excluded from the result.
    """
    writes = _read_count_writes(spark, tables)
    store_upkeep.quarantine_invalid_writes(writes, resolve_output_folder(spark, output))
    return count_writes.encode_protobuf(writes).selectExpr(
        "write_id", "word", "count", "hex(proto) AS proto_hex"
    )


def encode_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serialize each write to its JSON store value, in both layouts.

    Writes with a missing `word`, or a `tally` that is not between 0 and 2^31 - 1, are quarantined and
    excluded from the result.
    """
    writes = _read_count_writes(spark, tables)
    store_upkeep.quarantine_invalid_writes(writes, resolve_output_folder(spark, output))
    return count_writes.encode_json(writes)


def write_keyed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending writes into the store.

    One row per key in the updated store, with an `action` of 'added', 'replaced' or 'kept'. The latest
    valid write for each key is applied; invalid writes are quarantined.
    """
    files = read_table(spark, tables, "store_files")
    store = store_upkeep.apply_writes(
        _read_count_writes(spark, tables), files, resolve_output_folder(spark, output)
    )
    return store.filter("has_binary").selectExpr(
        "row_key", "action", "hex(proto) AS proto_hex"
    )


def latest_word_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compact the write log into a snapshot of the latest counts.

    One row per prefix and word, taken from the latest batch, even if a write for an earlier batch
    arrived after it.
    """
    return store_upkeep.snapshot_latest_counts(
        _read_count_writes(spark, tables), resolve_output_folder(spark, output)
    )


def store_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the version history (SCD Type 2) of each word's count.

    One row per write, with its version number, the previous count and its half-open validity interval
    in batch time.
    """
    return store_upkeep.write_history(
        _read_count_writes(spark, tables), resolve_output_folder(spark, output)
    )


def store_as_of(
    spark: SparkSession, tables: str, batch_time_ms: int | None = None
) -> DataFrame:
    """Return a point-in-time snapshot of the counts after a given batch, for rollback.

    One row per prefix and word, from its latest valid write. If `batch_time_ms` is omitted, only the
    latest batch is excluded.
    """
    writes = count_writes.filter_up_to_batch(
        _read_count_writes(spark, tables), batch_time_ms
    )
    return count_writes.latest_counts(count_writes.filter_valid_writes(writes))


def decode_protobuf_store(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every binary file in the store.

    A file is `valid` only if it exactly matches the writer's encoding; otherwise its word and count are
    null.
    """
    decoded = keyed_store.decode_binary_files(read_table(spark, tables, "store_files"))
    return decoded.select("file_name", "valid", "word", "count")


def migrate_json_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate the store's JSON files to the plain layout.

    One row per file with its original `layout`: 'old', 'plain', or 'bad' for quarantined files.
    """
    files = read_table(spark, tables, "store_files", spread=True)
    return store_upkeep.migrate_json_values(files, resolve_output_folder(spark, output))


def store_pair_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each key's binary and JSON files are consistent.

    One row per key. `status` is 'ok' or the first failed check, such as a missing file or a word that
    does not match the key.
    """
    return keyed_store.audit_file_pairs(
        read_table(spark, tables, "store_files", spread=True)
    ).select("row_key", "status")


def repair_store_pairs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Repair the keys that fail the pair audit.

    One row per failed key, with both values rebuilt from its latest usable file, or nulls if it has none.
    """
    files = read_table(spark, tables, "store_files", spread=True)
    repaired = store_upkeep.repair_pairs(files, resolve_output_folder(spark, output))
    return repaired.selectExpr(
        "row_key", "status", "word", "count", "hex(proto) AS proto_hex", "json"
    )


def _read_count_writes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "count_writes")
