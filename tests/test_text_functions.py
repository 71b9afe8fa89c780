import itertools
import re

from pyspark.sql.functions import timestamp_micros

from tallystream.functions import text
from tallystream.functions.clock import batch_time_ms
from tallystream.plans.topics.queries import decode_values
from tests.awkward import BOM, EMOJI
from tests.support import (
    MINUTE,
    assert_rows,
    evaluate_column_function,
    make_records,
    write_tables,
)

# Each case is (input line, words, cleaned tokens, raw tokens).
TOKENISATION_CASES = [
    (
        "afa faf afa",
        ["afa", "faf", "afa"],
        ["afa", "faf", "afa"],
        ["afa", "faf", "afa"],
    ),
    ("", [], [""], [""]),
    ("   ", [], [], []),
    (" a  b  ", ["a", "b"], ["", "a", "", "b"], ["", "a", "", "b"]),
    (
        "The the, THE!",
        ["The", "the", "THE"],
        ["The", "the", "", "THE"],
        ["The", "the,", "THE!"],
    ),
    (
        "snake_case café",
        ["snake", "case", "caf"],
        ["snake", "case", "caf"],
        ["snake_case", "café"],
    ),
    ("a\tb\t", ["a", "b"], ["a", "b"], ["a\tb\t"]),
    ('{"k": 69}', ["k", "69"], ["", "", "k", "", "", "69"], ['{"k":', "69}"]),
    ("!!!", [], [], ["!!!"]),
    (f"a{EMOJI}b", ["a", "b"], ["a", "b"], [f"a{EMOJI}b"]),
    (None, None, None, None),
]


def test_words_and_tokens(spark):
    lines, words, cleaned_tokens, raw_tokens = map(list, zip(*TOKENISATION_CASES))
    assert evaluate_column_function(spark, text.words, lines) == words
    assert (
        evaluate_column_function(
            spark, lambda line: text.tokens(text.blank_non_alnum(line)), lines
        )
        == cleaned_tokens
    )
    assert evaluate_column_function(spark, text.tokens, lines) == raw_tokens


def test_line_splitting_handles_newline_and_bom_combinations(spark):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product(f"\r\n\x85{BOM}", repeat=size)
    ]
    expected = [
        re.findall(r"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)", item.removeprefix(BOM))
        for item in texts
    ]
    assert evaluate_column_function(spark, text.lines, texts) == expected


def test_keyword_match_is_literal_and_case_insensitive(spark):
    lines = ["An ERROR here", "terrors", "err or", "ÉCHEC", "a.c", "abc"]

    def get_matching_lines(contains, keyword):
        return list(
            itertools.compress(
                lines,
                evaluate_column_function(
                    spark, lambda line: contains(line, keyword), lines
                ),
            )
        )

    for contains in (text.contains_ignoring_case, text.contains_ignoring_ascii_case):
        assert get_matching_lines(contains, "Error") == ["An ERROR here", "terrors"]
        assert get_matching_lines(contains, "a.c") == ["a.c"]
    assert get_matching_lines(text.contains_ignoring_case, "échec") == ["ÉCHEC"]
    assert get_matching_lines(text.contains_ignoring_ascii_case, "échec") == []


def test_invalid_utf8_replacement_matches_python_decoder(spark, tmp_path):
    alphabet = b"a\x80\xa0\xc2\xe0\xed\xf0\xff"
    values = [
        bytes(item)
        for size in range(5)
        for item in itertools.product(alphabet, repeat=size)
    ]
    records = make_records(None, *values)
    tables = write_tables(tmp_path, topic_records=[*records, records[-1]])
    expected = [
        (r.topic, 0, r.msg_offset, decoded, decoded.encode() != r.msg_value)
        for r in [*records[1:], records[-1]]
        for decoded in [r.msg_value.decode(errors="replace")]
    ]
    assert_rows(decode_values(spark, tables), expected)


def test_record_on_minute_boundary_belongs_to_next_batch(spark):
    arrival_times = [-MINUTE - 1, -1, 0, MINUTE - 1, MINUTE]
    batch_times = evaluate_column_function(
        spark,
        lambda micros: batch_time_ms(timestamp_micros(micros)),
        arrival_times,
        "bigint",
    )
    assert batch_times == [-60_000, 0, 60_000, 60_000, 120_000]
