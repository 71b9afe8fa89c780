"""Strict JSON parsing tests. The payloads are synthetic, and many are intentionally malformed."""

import json

from pyspark.sql.functions import forall, transform, when

from tallystream.functions.strict_json import as_integer, object_array
from tallystream.operators.messages import parse_messages
from tallystream.sources.tables import read_table
from tests.support import evaluate_column_function, make_records, write_tables

VALID_JSON = r'{"level": "A\t\"b", "x": [1, {"text": null}], "text": "-12"}'
PAYLOADS = [
    *(
        "{}",
        " { } ",
        "{,}",
        "",
        " ",
        "null",
        '"text"',
        '[{"text":"a"}]',
        '\x0c{"text":"a"}',
        '{"text":"a"}\x00',
    ),
    *(
        '{"text":"a"} {"text":"b"}',
        '{"text":"a"},"text":{}',
        '{"text":"a"}}',
        '{"a":{"text":"a"}',
        '{"text":"a",}',
    ),
    *(
        "{'text':'a'}",
        '{text:"a"}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1/**/}',
        '{"text":"a\tb"}',
        '{"a":"\\x"}',
    ),
    *(
        '{"text":1}',
        '{"text":"1"}',
        '{"text":true}',
        '{"text":"true"}',
        '{"text":[]}',
        '{"text":"[]"}',
    ),
    *(
        '{"text":"a","text":"a"}',
        '{"text":{"a":1,"a":2},"level":"3"}',
        '{"b":1,"b":2,"text":"{"}',
        '{"TEXT":"a"}',
    ),
    *(
        '{"_seal":"1","text":"a"}',
        '{"_seal":"1"} {}',
        '{"_damage":"none","text":"a"}',
        '{"_corrupt_record":"a"}',
    ),
    *(
        '{"text":1e999}',
        '{"text":-1e999}',
        '{"text":"Infinity"}',
        '{"text":"\\"Infinity\\""}',
    ),
    *(
        '{"a":' + "1" * 2000 + ',"text":"a"}',
        '{"a":' + "[" * 1200 + "]" * 1200 + ',"text":"a"}',
    ),
]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_single_char_edits(text):
    deletions = [text[:i] + text[i + 1 :] for i in range(len(text))]
    return deletions + [
        text[:i] + char + text[i:]
        for i in range(len(text) + 1)
        for char in '{}[]",:\\ 0'
    ]


def test_message_parsing_matches_strict_parser(spark, tmp_path):
    payloads = [VALID_JSON, *PAYLOADS, *generate_single_char_edits(VALID_JSON)]
    tables = write_tables(
        tmp_path,
        topic_records=make_records(*(payload.encode() for payload in payloads)),
    )
    parsed_df = parse_messages(
        read_table(spark, tables, "topic_records"), ["level", "text"]
    )

    def compute_expected(payload):
        value = parse_strict_json(payload)
        if not isinstance(value, dict):
            return "bad_json", None, None
        return "ok", *(
            value[name] if isinstance(value.get(name), str) else None
            for name in ("level", "text")
        )

    actual = {
        row.msg_value.decode(): (row.status, row.level, row.text)
        for row in parsed_df.collect()
    }
    assert actual == {payload: compute_expected(payload) for payload in payloads}


def test_object_array_parsing_matches_strict_parser(spark):
    texts = [
        "[]",
        " [ ] ",
        "[,]",
        "[] []",
        '{"n":1}',
        '[{"n":1e2}]',
        *generate_single_char_edits('[{"n":1,"o":"a"},{"n":-20}]'),
    ]

    def extract_numbers(text):
        numbers = transform(
            object_array(text, ["n"]), lambda item: as_integer(item["n"])
        )
        return when(forall(numbers, lambda number: number.isNotNull()), numbers)

    def compute_expected(text):
        items = parse_strict_json(text)
        if isinstance(items, list) and all(
            isinstance(item, dict) and type(item.get("n")) is int for item in items
        ):
            return [item["n"] for item in items]
        return None

    assert dict(
        zip(texts, evaluate_column_function(spark, extract_numbers, texts))
    ) == {text: compute_expected(text) for text in texts}
