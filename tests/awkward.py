"""Generate small edge-case tables that still satisfy the input data contracts.

All data is synthetic, including the deliberately malformed text and bytes. Timestamps span the
epoch, offsets cross zero and block boundaries, and some rows are duplicated.
"""

import json
import random

from tallystream.sources.records import DEFAULT_TOPIC
from tests.support import MINUTE, SECOND, Record

BOM = "\N{BYTE ORDER MARK}"
EMOJI = "\N{GRINNING FACE}"

TOPICS = [
    DEFAULT_TOPIC,
    "Test-Wordcount",
    "a_b.c",
    f'quo"te {EMOJI}',
    "no-marker",
    f"x{DEFAULT_TOPIC}",
]
WORDS = [
    "a",
    "A",
    "b",
    "ab",
    "Ab",
    "007",
    "7",
    "error",
    "ERROR",
    "terrors",
    "x" * 200,
    "zed",
    "true",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    ", ",
    "_",
    "'",
    "\t",
    "é",
    EMOJI,
    "\x0c",
    "\x85",
    "\N{LINE SEPARATOR}",
    "\x00",
]
LINE_ENDS = ["\n", "\n", "\r\n", "\r", "\n\n", "\n\r", " \n", "\n   \n", "\n!!!\n"]
FIRST_OFFSETS = [0, -40, 2**16 - 20, 2**31 - 20, 2**62]
OFFSET_STEPS = [1] * 20 + [2, 3, 64, 70_000]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    ledger = _generate_ledger(rng, records)
    texts = _generate_texts(rng)
    return {
        "topic_records": _with_duplicates(rng, records),
        "offset_ledger": _with_duplicates(rng, ledger),
        "batch_reports": _with_duplicates(rng, _generate_reports(rng, ledger)),
        "offset_files": _generate_offset_files(rng, records),
        "offset_dumps": list(enumerate(_generate_dumps(rng))),
        "store_files": _generate_store_files(rng),
        "count_writes": _with_duplicates(rng, _generate_count_writes(rng)),
        "text_files": [
            (f"dir/file {n}", text, rng.randint(-5000, 5000))
            for n, text in enumerate(texts)
        ],
        "documents": list(enumerate(texts)),
    }


def encode_protobuf(word: str, count: int) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value >> 7)
        )

    return (
        b"\x0a"
        + encode_varint(len(word.encode()))
        + word.encode()
        + b"\x10"
        + encode_varint(count)
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 30
    rng.shuffle(rows)
    return rows


def _generate_phrase(rng: random.Random) -> str:
    words = rng.choices(WORDS, k=rng.randint(0, 5)) + [
        f"w{rng.randint(0, 300)}"
    ] * rng.choice([0, 1, 1, 6])
    return rng.choice(["", "", " "]) + "".join(
        word + rng.choice(SEPARATORS) for word in words
    )


def _generate_texts(rng: random.Random) -> list[str | None]:
    def generate_line() -> str:
        return rng.choice(
            [
                _generate_phrase(rng),
                _generate_phrase(rng),
                "all rights are kept",
                "see also",
                "also see it",
            ]
        )

    texts = [
        "".join(
            generate_line() + rng.choice(LINE_ENDS) for _ in range(rng.randint(1, 9))
        )
        + generate_line()
        for _ in range(25)
    ]
    edge_cases = [
        None,
        "",
        BOM,
        f"{BOM}\n",
        f"{BOM}{BOM}a",
        "\n",
        "\r",
        "\r\r\n",
        "a\r",
        "alone",
        " ",
        "x x x x",
        "Terror",
    ]
    return [*edge_cases, *texts, texts[0], BOM + texts[1] + "\r\n"]


def _generate_value(rng: random.Random) -> bytes | None:
    message = {
        "level": rng.choice(["INFO", "ERROR", 3, None]),
        "source": "s",
        "text": _generate_phrase(rng),
    }
    valid = json.dumps(message, ensure_ascii=rng.random() < 0.5).encode()
    nested = json.dumps(
        {
            "ctx": {"text": "inner"},
            "Text": "capital",
            "text": rng.choice([["a"], 7, "7", "{}"]),
        }
    )
    invalid = [
        None,
        b"",
        b" ",
        valid[:-3],
        valid + b" x",
        valid + valid,
        b"[" + valid + b"]",
        b"12",
        b"null",
    ]
    edge_cases = [
        b"{}",
        b"\n " + valid + b"\r\n",
        nested.encode(),
        b"ERR\xffOR a\xe2\x82error\xc0",
        _generate_phrase(rng).encode(),
    ]
    return rng.choice([valid] * 12 + invalid + edge_cases)


def _generate_records(rng: random.Random) -> list[Record]:
    records = []
    for topic in TOPICS:
        for partition in rng.sample(
            [0, 1, 2, 10], k=3 if topic == DEFAULT_TOPIC else rng.randint(1, 2)
        ):
            offset = rng.choice(FIRST_OFFSETS)
            minutes = rng.sample(range(-6, 14), k=rng.randint(1, 12))
            for _ in range(260 if not records else rng.randint(1, 40)):
                arrived_at = rng.choice(minutes) * MINUTE + rng.choice(
                    [0, 0, 1, -1, 999, 30 * SECOND]
                )
                delay = rng.choice(
                    [
                        0,
                        1,
                        -SECOND,
                        2 * MINUTE,
                        10 * MINUTE,
                        10 * MINUTE + 1,
                        90 * MINUTE,
                        None,
                    ]
                )
                key = rng.choice(
                    [None, "", "k", "K", "hot", "hot", EMOJI, "\N{FULLWIDTH TILDE}"]
                )
                created_at = None if delay is None else arrived_at - delay
                records.append(
                    Record(
                        key,
                        _generate_value(rng),
                        topic,
                        partition,
                        offset,
                        created_at,
                        arrived_at,
                    )
                )
                offset += rng.choice(OFFSET_STEPS)
                if rng.random() < 0.05:
                    records.append(
                        records[-1]._replace(
                            msg_offset=offset, arrived_at=arrived_at + 7 * MINUTE
                        )
                    )
                    offset += 1
    return [*records, Record(topic="only-nulls", created_at=None)]


def _group_offsets_by_partition(
    records: list[Record],
) -> dict[tuple[str, int], list[int]]:
    offsets: dict[tuple[str, int], list[int]] = {}
    for record in records:
        offsets.setdefault((record.topic, record.partition_id), []).append(
            record.msg_offset
        )
    return offsets


def _generate_ledger(rng: random.Random, records: list[Record]) -> list[tuple]:
    rows = []
    for (topic, partition), offsets in {
        **_group_offsets_by_partition(records),
        ("gone", 0): [5, 9],
        ("a_b.c", 77): [1, 2],
    }.items():
        until_offset = offsets[0]
        for minute in sorted(
            rng.sample([*range(-3, 4), *range(57, 63), 200], k=rng.randint(0, 12))
        ):
            from_offset = rng.choice(
                [until_offset] * 4 + [rng.choice(offsets), offsets[0] - 2**34]
            )
            until_offset = rng.choice(
                [
                    from_offset,
                    from_offset + rng.randint(1, 9),
                    rng.choice(offsets),
                    rng.choice(offsets) + 1,
                ]
            )
            rows.append((minute * 60_000, topic, partition, from_offset, until_offset))
    return rows


def _generate_reports(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    rows = []
    for batch_ms, topic in sorted(
        {row[:2] for row in ledger} | {(30_000, "a_b.c"), (60_001, "unknown")}
    ):
        for _ in range(rng.choice([0, 1, 1, 2])):
            duration = rng.choice(
                [None, 1500, MINUTE, MINUTE + 1, rng.randint(0, 2 * MINUTE)]
            )
            reason = (
                "lost"
                if topic == "no-marker"
                else rng.choice([None, None, None, "", "disk\nfull"])
            )
            rows.append(
                (
                    batch_ms,
                    topic,
                    batch_ms * 1000,
                    None if duration is None else batch_ms * 1000 + duration,
                    reason,
                )
            )
    return rows


def _generate_offset_files(rng: random.Random, records: list[Record]) -> list[tuple]:
    files = {}
    for topic in TOPICS:
        ranges = [
            {
                "untilOffset": rng.choice(offsets),
                "fromOffset": offsets[0],
                "partition": partition,
                "topic": name,
            }
            for (name, partition), offsets in _group_offsets_by_partition(
                records
            ).items()
            if name == topic
        ]
        first_range, valid_json = ranges[0], json.dumps(ranges)
        texts = [
            json.dumps(ranges[:2], indent=1),
            valid_json,
            "[ ]",
            json.dumps([{**first_range, "epoch": {"x": 1}}]),
        ]
        texts += [
            None,
            "",
            valid_json[:-1],
            valid_json + "]",
            valid_json + valid_json,
            json.dumps(first_range),
            "[null]",
            "[[]]",
            "[1]",
        ]
        overrides = [
            {"topic": "other"},
            {"partition": "0"},
            {"fromOffset": 1.0},
            {"untilOffset": 2**63},
            {"topic": None},
        ]
        texts += [
            json.dumps([first_range, first_range]),
            *(json.dumps([{**first_range, **override}]) for override in overrides),
        ]
        files |= {
            f"checkpoints/{batch_ms}_{topic}": text
            for batch_ms, text in enumerate(texts, 1)
        }
        files |= {
            f"checkpoints/{name}_{topic}": valid_json
            for name in ("01", "old-1", "", "9" * 18, "9" * 19)
        }
        if topic != "no-marker":
            markers = [None, "", "2\n", "01", "404", "1", "2", "3", "5", "7"]
            files[f"markers/{topic}"] = (
                "1" if topic == DEFAULT_TOPIC else rng.choice(markers)
            )
    return [(path, text, 0) for path, text in files.items()]


def _generate_dumps(rng: random.Random) -> list[str | None]:
    valid_lines = [
        "t:0:1:2",
        "t:+1::-3",
        ":2:x:007:extra:",
        "t:00:1:2",
        f"u:{2**31 - 1}:0:{2**63 - 1}",
        f"T:0::{-(2**63)}",
    ]
    invalid_lines = [
        "",
        "t:3",
        "t:3:0:",
        "t: 3:0:1",
        "t:3:0:1\r",
        f"t:{2**31}:0:1",
        f"t:3:0:{2**63}",
        "t:3:0:1.0",
        "t:-:0:1",
    ]
    lines = [*valid_lines, *valid_lines, "v:" + "0" * 30 + "4:0:1:\r", *invalid_lines]
    dumps = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 3)))
        + rng.choice(["", "\n", "\n\n"])
        for _ in range(80)
    ]
    return [None, "\n", *valid_lines, *invalid_lines, *dumps]


def _generate_store_files(rng: random.Random) -> list[tuple]:
    files = {
        ".txt": b"{}",
        "word_a.txt.txt": b'{"word":"a.txt","count":1}',
        "word_": encode_protobuf("", 0),
    }
    for word in [*WORDS, f"é{EMOJI}", 'q"\\', *(f"w{n}" for n in range(150))]:
        count = rng.choice([0, 1, 127, 128, 2**14, 2**31 - 1])
        stored_word = rng.choice([word] * 9 + ["other"])
        valid_proto = encode_protobuf(stored_word, count)
        invalid_protos = [
            None,
            b"",
            valid_proto[:-1],
            valid_proto + b"\x00",
            encode_protobuf(stored_word, 2**31),
            b"\x0a\x01\xff\x10\x01",
        ]
        invalid_protos += [
            b"\x10\x01\x0a\x01a",
            b"\x0a\x81\x00a\x10\x01",
            b"\x0a\x01a\x10\x81\x00",
            b"\x0a" + b"\xff" * 9,
        ]
        invalid_protos += [b"\x0a\xff\xff\xff\xff\x7f\x10\x01", b"\x0a\x01a\x10"]
        standard, legacy = {"word": stored_word, "count": count}, {
            "count_": count,
            "extra": [1],
            "word_": stored_word,
        }
        objects = [standard, legacy] * 6 + [
            {**standard, "count": bad_count}
            for bad_count in (-1, 2**31, "1", 1.0, 5, None)
        ]
        objects += [
            {**standard, "word": 7},
            {**standard, **legacy, "count_": "x"},
            {**legacy, "word": "b", "count": 9},
            [standard],
        ]
        json_payloads = [
            *(json.dumps(value).encode() for value in objects),
            None,
            b"",
            b'{"word":"a","count":1}}',
            b"\xff",
        ]
        if rng.random() < 0.9:
            files[f"word_{word}"] = rng.choice([valid_proto] * 25 + invalid_protos)
        if rng.random() < 0.9:
            files[f"word_{word}.txt"] = rng.choice(json_payloads)
    return [(name, data, 0) for name, data in files.items()]


def _generate_count_writes(rng: random.Random) -> list[tuple]:
    words = [
        *WORDS,
        *["hot"] * 9,
        None,
        "",
        " a",
        "a.txt",
        "a_b",
        'q"\\/',
        "\x00\x1f\x7f\b\t\n\f\r",
        EMOJI,
        "é" * 64,
    ]
    counts = [
        None,
        -1,
        0,
        1,
        127,
        128,
        300,
        2**14,
        2**21,
        2**28,
        2**31 - 1,
        2**31,
        2**63 - 1,
    ]
    prefixes = ["word", "word", "readme", "word_a"]
    return [
        (
            write_id,
            rng.randint(-2, 3) * 60_000,
            rng.choice(prefixes),
            rng.choice(words),
            rng.choice(counts),
        )
        for write_id in range(-10, 300)
    ]
