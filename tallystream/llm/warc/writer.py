"""Writes pages as WARC 1.1 archives, one per task."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1

from tallystream.filesystem import list_names, make_folder
from tallystream.llm.expressions import quoted, sanitize_text
from tallystream.llm.tasks import rows_of
from tallystream.llm.warc.files import resolve_filesystem
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize

# Extension fields that link a record to its page, and a revisit record to the page that stores its payload.
PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"

# The standard WARC profile for revisit records with a duplicate payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write one record per row to a shared `folder` with no existing archives; return (path, n_records).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id
    becomes a response record, and the rest become revisit records that refer to it. Only digests are
    shuffled to find duplicates. Each task writes a temporary file and renames it on completion, so
    failed or retried tasks leave no partial or duplicate archives.

    Payloads can be text (written as UTF-8) or binary, of any length; null is treated as empty. A null
    or empty URL becomes `about:blank`. Rows that tie for the largest id are all responses, and null
    ids sort lowest. Other columns are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    if any(name.endswith(".warc.gz") for name in list_names(spark, folder)):
        raise FileExistsError(f"{folder} holds archives already.")
    captures = pages.select(
        col(quoted(id_column)).cast("bigint").alias("page_id"),
        sanitize_text(url).alias("url"),
        coalesce(col(quoted(payload)).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))

    digest_groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_pages = digest_groups.agg(
        F.max("page_id").alias("holder"), count("*").alias("copies")
    ).filter("copies > 1")
    records = (
        Lookup.of(canonical_pages.drop("copies"))
        .join(captures, ["digest"], "left")
        .selectExpr(
            "page_id",
            "url",
            "payload",
            "digest",
            "if(holder <=> page_id, NULL, holder) AS refers_to",
        )
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, make_folder(spark, folder), date)
    return materialize(
        records.mapInArrow(write_partition, "path STRING, n_records BIGINT")
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = rows_of(batches)
    if (first_row := next(rows, None)) is None:
        return
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():06d}.warc.gz"
    filesystem, fs_path = resolve_filesystem(folder)
    temp_path = f"{fs_path}/.{filename}.{task_context.taskAttemptId()}.open"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(
                zlib.compress(_serialize_record(date, *row), wbits=_GZIP_WBITS)
            )
            n_records += 1
    filesystem.move(temp_path, f"{fs_path}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "n_records": [n_records]})


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {target_page_id} {digest}').urn}>"

    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
            REFERS_TO_PAGE_FIELD: refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
