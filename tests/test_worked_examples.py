"""Check queries against hand-computed results for edge cases: ties, thresholds and empty ranges."""

from math import log

import pytest

from tallystream.plans import get_queries
from tests.awkward import encode_protobuf
from tests.support import (
    MINUTE,
    SECOND,
    Record,
    assert_rows,
    make_text_files,
    write_tables,
)

QUERIES = get_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *options, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **tables), *options
    )


def record(offset=0, value=None, minute=0, partition=0, key=None, topic="t"):
    return Record(key, value, topic, partition, offset, 0, minute * MINUTE)


def make_records_by_minute(*messages):
    return [
        record(offset, value, minute) for offset, (minute, value) in enumerate(messages)
    ]


def report(batch_time_ms, failure_reason=None, took=0):
    return batch_time_ms, "t", 0, took, failure_reason


def test_committed_ranges_use_latest_successful_batch_and_treat_empty_reason_as_failure(
    run,
):
    ledger = [
        (1, "t", 0, 0, 4),
        (2, "t", 0, 4, 4),
        (2, "t", 0, 4, 4),
        (3, "t", 0, 4, 9),
        (2, "u", 0, 0, 1),
    ]
    result = run(
        "committed_ranges",
        offset_ledger=ledger,
        batch_reports=[report(1), report(2), report(3, "")],
    )
    assert_rows(result, [(2, "t", 0, 4, 4)])


def test_initial_stats_groups_by_first_code_point(run):
    records = [
        ("ab", 3),
        ("a", -1),
        ("A", 1),
        (" a", 2),
        ("😀x", 2**31),
        ("", 5),
        ("a", None),
    ]
    result = run(
        "initial_stats",
        count_writes=[(write_id, 0, "p", *row) for write_id, row in enumerate(records)],
    )
    assert_rows(
        result, [("a", 2, 2.0), ("A", 1, 1.0), (" ", 1, 2.0), ("😀", 1, 2.0**31)]
    )


def test_late_write_for_older_batch_does_not_overwrite_latest_count(run):
    writes = [
        (1, 2, "p", "a", 5),
        (2, 2, "p", "a", None),
        (3, 1, "p", "a", 7),
        (4, 1, "p", "", 1),
        (5, 1, "p", None, 1),
    ]
    assert_rows(
        run("latest_word_counts", count_writes=writes),
        [("p", "a", None, 2), ("p", "", 1, 1)],
    )


def test_lines_are_counted_untrimmed(run):
    files = make_text_files("\ufeffa\r\n\na \ra\n", "", None)
    assert_rows(run("count_by_value", text_files=files), [("a", 2), ("", 1), ("a ", 1)])


def test_repair_uses_latest_file_and_prefers_binary_on_tie(run):
    files = [(f"p_{word}", encode_protobuf(word, 1), 5) for word in "abc"]
    files += [
        (f"p_{word}.txt", f'{{"word":"{word}","count":2}}'.encode(), mtime)
        for word, mtime in zip("abc", (4, 5, 6))
    ]
    assert_rows(
        run("repair_store_pairs", store_files=files).select("word", "count"),
        [("a", 1), ("b", 1), ("c", 2)],
    )


def test_resume_handles_each_offset_folder_state(run):
    files = {
        "markers/a": "1",
        "checkpoints/1_a": '[{"topic":"a","partition":0,"fromOffset":0,"untilOffset":9}]',
    }
    files |= {
        "markers/b": "1\n",
        "checkpoints/1_b": "[]",
        "markers/c": "1",
        "checkpoints/1_c": "",
    }
    records = [record(3, topic=topic) for topic in "abcd"] + [
        record(4, partition=1, topic="a")
    ]
    result = run(
        "resume_from_offset_files",
        offset_files=[(*file, 0) for file in files.items()],
        topic_records=records,
    )
    expected = [
        ("a", 0, "resumed", 9),
        ("a", 1, "unlisted", 4),
        ("b", 0, "no_checkpoint", 3),
    ]
    assert_rows(
        result, [*expected, ("c", 0, "corrupt", None), ("d", 0, "no_marker", 3)]
    )


def test_failed_batch_records_below_committed_offset_are_reported_lost(run):
    ledger = [
        (1, "t", 0, 0, 2),
        (2, "t", 0, 1, 3),
        (3, "t", 0, 3, 5),
        (4, "t", 0, 5, 6),
    ]
    reports = [report(1), report(2), report(3, "failed"), report(4)]
    result = run(
        "delivery_audit",
        topic_records=[record(n) for n in (*range(10), 0)],
        offset_ledger=ledger,
        batch_reports=reports,
    )
    assert_rows(result, [("t", 0, 3, 1, 2, 4)])


def test_offset_gap_marks_batch_incomplete_and_reversed_range_is_empty(run):
    records = [record(0, b"abc"), record(0, b"abc"), record(2), record(3, b"x")]
    result = run(
        "ledger_reconciliation",
        topic_records=records,
        offset_ledger=[(1, "t", 0, 0, 3), (2, "t", 0, 4, 3)],
    )
    assert_rows(result, [("t", 1, 3, 2, 3, False), ("t", 2, 0, 0, 0, True)])


def test_gaps_and_overlaps_are_measured_from_the_preceding_range(run):
    ledger = [
        (1, "t", 0, 2, 5),
        (2, "t", 0, 5, 5),
        (10**9, "t", 0, 8, 9),
        (10**9 + 1, "t", 0, 7, 9),
    ]
    expected = [("t", 0, 10**9, 2, "gap", 3), ("t", 0, 10**9 + 1, 10**9, "overlap", 2)]
    assert_rows(run("ledger_continuity_audit", offset_ledger=ledger), expected)


def test_catch_up_batches_are_contiguous_across_offset_gaps(run):
    records = [record(offset) for offset in (1, 5, 5, 9, 200)]
    result = run(
        "plan_catch_up_batches",
        2,
        topic_records=records,
        offset_ledger=[(1, "t", 0, 0, 3)],
        batch_reports=[report(1)],
    )
    assert_rows(result, [("t", 0, 1, 3, 10, 2), ("t", 0, 2, 10, 201, 1)])


def test_idle_partition_seeks_to_end_offset(run):
    result = run(
        "offsets_for_times",
        topic_records=[
            record(1),
            record(7, minute=5),
            record(3, minute=4, partition=1),
        ],
    )
    assert_rows(
        result,
        [("t", 0, 0, 1), ("t", 0, 300_000, 7), ("t", 1, 0, 3), ("t", 1, 300_000, 4)],
    )


def test_top_key_ties_resolve_to_smallest_key(run):
    records = [
        record(0, b"xy", key="a"),
        record(1, key="B"),
        record(2),
        record(partition=1),
    ]
    assert_rows(
        run("partition_skew", topic_records=records),
        [("t", 0, 3, 2, 1.5, "B", 1), ("t", 1, 1, 0, 0.5, None, 0)],
    )


def test_one_minute_pause_and_slow_batch_thresholds_are_exclusive(run):
    reports = [
        report(0, "x"),
        report(0, took=MINUTE),
        report(60_000, "x", MINUTE + 1),
        report(120_001, took=None),
    ]
    expected = [("t", 0, 60_000, 2, 1, 1, None), ("t", 120_001, 120_001, 1, 0, 0, 1)]
    assert_rows(run("consumer_runs", batch_reports=reports), expected)


def test_duration_model_uses_longest_successful_attempt_per_batch(run):
    reports = [
        report(1, took=SECOND),
        report(2, took=2 * SECOND),
        report(2, took=3 * SECOND),
        report(2, "x", MINUTE),
    ]
    result = run(
        "batch_duration_model",
        offset_ledger=[(1, "t", 0, 0, 0), (2, "t", 0, 0, 10)],
        batch_reports=reports,
    )
    assert_rows(result, [("t", 2, 1000.0, 200.0)])


def test_trending_word_count_must_exceed_previous_five_minute_window(run):
    records = make_records_by_minute(
        (0, b"tie " * 5 + b"up " * 4),
        (5, b"tie up " * 5 + b"few " * 4),
        (11, b"tie " * 5),
    )
    assert_rows(
        run("trending_words", topic_records=records),
        [(360_000, "up", 5, 4), (720_000, "tie", 5, 0)],
    )


def test_batch_without_words_preserves_vocabulary_size(run):
    result = run(
        "vocabulary_growth",
        topic_records=make_records_by_minute((0, b"a a b"), (1, None), (2, b"b B")),
    )
    assert_rows(
        result,
        [
            ("t", 60_000, 3, 2, 2, 2),
            ("t", 120_000, 0, 0, 0, 2),
            ("t", 180_000, 2, 2, 1, 3),
        ],
    )


def test_top_word_ties_are_broken_by_code_point(run):
    result = run(
        "top_words_per_batch", 2, topic_records=make_records_by_minute((0, b"z z a B"))
    )
    assert_rows(result, [("t", 60_000, 1, "z", 2), ("t", 60_000, 2, "B", 1)])


def test_lift_requires_three_matches_and_counts_messages(run):
    values = [
        b"disk disk ERROR",
        b"disk terrors",
        b"disk ERROR",
        b"disk",
        b"",
        b"calm",
        None,
    ]
    assert_rows(
        run(
            "keyword_word_lift",
            topic_records=make_records_by_minute(*((0, v) for v in values)),
        ),
        [("disk", 4, 3, 1.5)],
    )


def test_word_in_every_file_has_zero_tf_idf(run):
    result = run(
        "file_keywords",
        2,
        text_files=make_text_files("all all all c b b a", "all", "!"),
    )
    assert_rows(
        result,
        [
            ("file 0", 1, "b", 2, 2 * log(2)),
            ("file 0", 2, "a", 1, log(2)),
            ("file 1", 1, "all", 1, 0.0),
        ],
    )


def test_bigrams_do_not_cross_lines(run):
    result = run("adjacent_word_pairs", text_files=make_text_files("a a,b\rc b"))
    assert_rows(result, [("a", "a", 1, 1.5), ("a", "b", 1, 0.75), ("c", "b", 1, 1.5)])


def test_phrase_edge_requires_quarter_of_occurrences_of_each_word(run):
    text = "a b\nb a\na b\n" + "a\n" * 9 + "c d\n" * 3 + "c\n" * 10 + "e f\n" * 2
    assert_rows(
        run("phrase_groups", text_files=make_text_files(text)),
        [("a", "a", 2), ("b", "a", 2)],
    )


def test_tied_words_have_distinct_ranks(run):
    result = run("word_rank_coverage", text_files=make_text_files("z z a B"))
    assert_rows(result, [("z", 2, 1, 0.5), ("B", 1, 2, 0.75), ("a", 1, 3, 1.0)])


def test_top_case_variant_ties_are_broken_by_code_point(run):
    assert_rows(
        run("word_case_variants", text_files=make_text_files("ab ab Ab Ab AB")),
        [("ab", 5, 3, "Ab", 2)],
    )


def test_frequent_word_sets_count_long_lines_without_truncation(run):
    words = [f"w{number}" for number in range(4000)]
    # Each word also appears in four ten-word lines, co-occurring with different words in each.
    short_lines = [
        [words[400 * i + (row + i * shift) % 400] for i in range(10)]
        for shift in range(4)
        for row in range(400)
    ]
    text = "\n".join(map(" ".join, [words, *short_lines, *4 * [words[:3]]]))
    expected = [("w0 w1", 2, 5), ("w0 w2", 2, 5), ("w1 w2", 2, 5), ("w0 w1 w2", 3, 5)]
    assert_rows(run("frequent_word_sets", text_files=make_text_files(text)), expected)


def test_latency_uses_first_successful_batch_containing_record(run):
    ledger = [(1, "t", 0, 0, 1), (2, "t", 0, 0, 2), (3, "t", 0, 2, 4)]
    reports = [
        report(1, took=SECOND),
        report(2, took=5 * SECOND),
        report(3, "failed", SECOND),
    ]
    records = [record(0), record(0), record(1), record(2), record(3, minute=10)]
    result = run(
        "end_to_end_latency",
        topic_records=records,
        offset_ledger=ledger,
        batch_reports=reports,
    )
    assert_rows(
        result,
        [("t", 0, 3, 2, 1000, 5000, 5000), ("t", 600_000, 1, 0, None, None, None)],
    )
