"""Packs documents into training sequences by concatenating their tokens and cutting at fixed lengths."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tallystream.llm.expressions import quoted, sanitize_text
from tallystream.llm.tasks import (
    WorkerSingleton,
    iter_with_memory_release,
    lengths_to_offsets,
    iter_slices,
)
from tallystream.llm.word_cache import ID_TYPE, WordCache, encode_whole
from tallystream.operators.joins import Lookup
from tallystream.scratch import stored

SEQUENCE_LENGTH = 2048

_ID_BYTES = ID_TYPE.itemsize
# Has each kind of place at which `WordCache` cuts, to tell whether a tokenizer minds.
_PROBE_TEXT = (
    "One of the  words, e.g. it's 42;\n\n\tand\r\nso on: x.y (R&D) C# élan ü!? \n end. "
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a boundary record for each piece of a document that lies in one sequence.

    The columns are doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence) and token_ids (little-endian unsigned 32-bit integers).
    Every sequence but the last is full.

    The first pass tokenizes and notes where each document lies in its partition. It is written to
    the shared folder, so that a retried task can't move anything once totals are known. Prefix sums
    over the partitions' totals then give the second pass global offsets; no token is shuffled.

    A document is its ids by a `tokenizers` file and then `end_id`, so a null or empty text is that
    one id, and a long one spans many sequences. Documents keep the order of `docs`. Each row is
    packed, whether its id is repeated or null. Other columns are ignored; no rows give no pieces.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token.")
    texts = docs.select(
        col(quoted(id_column)).cast("bigint").alias("doc_id"),
        sanitize_text(text).alias("text"),
    )
    encoder = WorkerSingleton(
        docs.sparkSession,
        _build_encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )
    schema = "doc_id BIGINT, part INT, part_offset BIGINT, doc_tokens BIGINT, token_ids BINARY"
    tokens = stored(texts.mapInArrow(partial(_tokenize, encoder, end_id), schema))

    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # This window sees one row per partition.
    before = F.sum("total").over(Window.orderBy("part")) - col("total")
    placed = Lookup.of(totals.select("part", before.alias("before"))).join(
        tokens, ["part"]
    )
    return _split_at_sequence_boundaries(
        placed.withColumn("first", expr("before + part_offset")), sequence_length
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Join the pieces of `pack_documents`: (sequence_id, n_tokens, token_ids, boundaries).

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    `boundaries` lists (offset, doc_id, start, length), for masking attention across documents.
    """
    in_order = "sort_array(collect_list(struct(offset, doc_id, start, length, token_ids))) AS pieces"
    sequences = pieces.groupBy("sequence_id").agg(
        expr(in_order), F.sum("length").alias("n_tokens")
    )
    joined = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids))"
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {sequence_length})"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({joined}, int({_ID_BYTES} * {padded_length}), X'{_packed(pad_id).hex()}') AS token_ids",
        "transform(pieces, piece -> struct(piece.offset, piece.doc_id, piece.start, piece.length)) AS boundaries",
    )


def _split_at_sequence_boundaries(documents: DataFrame, length: int) -> DataFrame:
    """Cut documents, each starting at the global offset `first`, at the multiples of `length`."""
    windows = f"explode(sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length})) AS sequence_id"
    pieces = documents.selectExpr("*", windows).selectExpr(
        "*",
        f"greatest(sequence_id * {length} - first, 0) AS start",
        f"least((sequence_id + 1) * {length} - first, doc_tokens) AS stop",
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "stop - start AS length",
        "doc_tokens",
        "sequence_id",
        f"(first + start) % {length} AS offset",
        f"substring(token_ids, int({_ID_BYTES} * start + 1), int({_ID_BYTES} * (stop - start))) AS token_ids",
    )


def _tokenize(
    encoder: WorkerSingleton, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    part, total = TaskContext.get().partitionId(), 0
    for batch in iter_with_memory_release(batches):
        for some in iter_slices(batch["text"]):
            docs = batch[some]
            ids = pc.binary_join_element_wise(
                encoder.get()(docs["text"]).cast(pa.binary()), _packed(end_id), b""
            )
            counts = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
            offsets = total + lengths_to_offsets(counts)
            total = offsets[-1]
            columns = [
                docs["doc_id"],
                np.full(len(docs), part, np.int32),
                offsets[:-1],
                counts,
                ids,
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "part", "part_offset", "doc_tokens", "token_ids"],
            )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function from texts to packed ids, by the quickest way that agrees with the tokenizer."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    tokenize = tokenizer.model.tokenize

    def encode_plainly(words: list[str]) -> list[list[int]]:
        """Words of ASCII letters go straight to the model; normalizing and splitting them costs more than merging."""
        plain = [word.isascii() and word.lstrip(" \n").isalpha() for word in words]
        others = iter(
            encode_each([word for word, is_plain in zip(words, plain) if not is_plain])
        )
        return [
            (
                [token.id for token in tokenize(word.lstrip().lower())]
                if is_plain
                else next(others)
            )
            for word, is_plain in zip(words, plain)
        ]

    whole = partial(encode_whole, encode_each)
    probe = pa.array([_PROBE_TEXT])
    if tokenizer.pre_tokenizer is None:
        return whole
    adds_words = any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    shortcuts = [
        WordCache(way).encode
        for way in ([encode_each] if adds_words else [encode_plainly, encode_each])
    ]
    return next(
        (shortcut for shortcut in shortcuts if shortcut(probe) == whole(probe)), whole
    )


def _packed(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")
