"""Queries that run each operator with its production settings on a full table in the `tables` directory.

For large outputs, such as token ids, the query returns sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha1, substring_index, when

from tallystream.llm.bpe import BytePairCodec
from tallystream.llm.fingerprints import fingerprint_documents
from tallystream.llm.language import identify_languages, fit_profiles
from tallystream.llm.line_templates import drop_recurring_lines
from tallystream.llm.near_copies import group_near_duplicates
from tallystream.llm.neighbours import HashIndex
from tallystream.llm.packing import pack_documents
from tallystream.llm.pii.candidates import KINDS
from tallystream.llm.pii.detector import Detector
from tallystream.llm.pii.examples import generate_synthetic_examples
from tallystream.llm.shingles import SimilarityConfig
from tallystream.llm.tables import read_corpus_table, tokenizer_file
from tallystream.llm.url_filter import (
    BlockingPolicy,
    Rule,
    classify_urls,
    label_by_content,
)
from tallystream.llm.warc.reader import read_warc
from tallystream.llm.warc.writer import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, write_warc
from tallystream.scratch import resolve_output_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
URL_BLOCKING_POLICY = BlockingPolicy(max_odds_ratio=2)


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, tables, "embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents transitively, at 85% Jaccard similarity over three-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, tables, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest of those marked `is_certain`."""

    def format_spans_sql(spans: str) -> str:
        sorted_spans = f"sort_array(transform({spans}, s -> struct(array_position(array{KINDS}, s.kind), s.start, s.end, s.kind)))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = Detector.fit(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, tables, "documents")
    )
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.is_certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in at least ten documents."""
    return drop_recurring_lines(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    ).docs


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    folder = resolve_output_folder(spark, output)
    write_warc(read_corpus_table(spark, tables, "pages"), folder)

    def get_header(name: str) -> Column:
        return col("headers")[name.lower()]

    is_revisit = col("record_type") == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("bigint")
    declared_digest = substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    return read_warc(spark, folder).select(
        get_header(PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        get_header(REFERS_TO_PAGE_FIELD).cast("bigint").alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's Merkle tree, to store and compare against a later snapshot."""
    return fingerprint_documents(read_corpus_table(spark, tables, "documents")).select(
        "doc_id", "tree"
    )


def byte_pair_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return the token count and digests of the ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(RANKS_FILE, tokenizers))
    return codec.round_trip(read_corpus_table(spark, tables, "documents")).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's rate of low-quality pages."""
    pages = read_corpus_table(spark, tables, "pages")
    classified_pages = classify_urls(
        pages.select("page_id", "url"),
        label_by_content(pages),
        URL_RULES,
        URL_BLOCKING_POLICY,
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, training on all but the 20% marked `held_out`."""
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    predictions = identify_languages(docs, fit_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences; return each chunk's position and the CRC-32 of its token ids."""
    docs = read_corpus_table(spark, tables, "documents")
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizers), end_id=END_OF_DOCUMENT
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
