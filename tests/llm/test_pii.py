"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallystream.llm import queries
from tallystream.llm.pii import boosting
from tallystream.llm.pii.detector import Detector
from tallystream.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import fetch_rows, capture_plan


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    return Detector.fit(generate_synthetic_examples(spark))


def test_spans_flagged_certain_match_reference_rules(spark, detector):
    rng = random.Random(0)
    fragments = [
        "a",
        "é😀",
        "_",
        "@",
        "x.y",
        "b@c.d",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111",
        "11111111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-2]
    rows = detector.find(create_documents_df(spark, texts)).collect()
    assert {span.kind for row in rows for span in row.spans if span.is_certain} == set(
        REFERENCE_RULES
    )
    for row in rows:
        assert sorted(span[:3] for span in row.spans if span.is_certain) == sorted(
            reference_pii_spans(row.text)
        ), row.text


def test_query_counts_and_hashes_spans_flagged_certain(spark, larger_tables):
    texts = dict(fetch_rows(larger_tables, "SELECT doc_id, text FROM documents"))
    rows = queries.personal_data(spark, larger_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_detector_has_high_recall_and_precision_on_held_out_examples(spark, detector):
    rows = detector.find(
        generate_synthetic_examples(spark, per_form=10, seed=1), spans="found"
    ).collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[column]}
        for column in ("spans", "found")
    )
    assert len(expected & predicted) >= 0.95 * len(expected) and len(
        expected & predicted
    ) >= 0.95 * len(predicted)


def test_redaction_uses_format_and_context(spark, detector):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "Order 5550142981 shipped on 2024-03-15 at 12:30:45 for 1 250 000, version 3.11.4.",
        "commit 9f2c1d7e8a3b4c5d6e7f8091a2b3c4d5e6f70812 and lot 9807915762804490",
        "1" * 60_000 + " a@" + "b" * 60_000,
    ]
    expected = {text: text for text in non_pii_texts} | {
        "\ufeff😀 ann@example.org\ufeff, 10.0.0.7": "\ufeff😀 <EMAIL>\ufeff, <IP>",
        "Please call 5550142981 or, after six o'clock in the evening, (555) 014-2982.": (
            "Please call <PHONE> or, after six o'clock in the evening, <PHONE>."
        ),
        'token = "9f2c1d7e8a3b4c5d6e7f8091a2b3c4d5e6f70812"': 'token = "<SECRET>"',
        "9807915762804490 4111111111111111": "9807915762804490 <CARD>",
        "bob [at] example [dot] com has 078-05-1120": "<EMAIL> has <NATIONAL_ID>",
        "+1 555 014 2981@example.com!": "<PHONE>!",
        "a@b.cc " * 5000: "<EMAIL> " * 5000,
        "a@b" + ".c" * 30_000: "<EMAIL>",
    }
    texts = [*expected] * 2
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (expected[text], "mine") for text in texts
    ]


def test_context_keyword_applies_to_whole_list_until_next_keyword(spark, detector):
    # The numbers and tokens are synthetic.
    numbers = [f"555014298{digit}" for digit in range(6)]
    tokens = [hashlib.sha1(number.encode()).hexdigest() for number in numbers]
    expected = {
        "😀 phone: " + ", ".join(numbers): "😀 phone: " + ", ".join(["<PHONE>"] * 6),
        "phone: " + ",".join(numbers): "phone: " + ",".join(["<PHONE>"] * 6),
        "token: " + "; ".join(tokens): "token: " + "; ".join(["<SECRET>"] * 6),
        "ssn 078051120, 078051121 and 078051122": "ssn <NATIONAL_ID>, <NATIONAL_ID> and <NATIONAL_ID>",
        "call 5550142981, at home 5550142982": "call <PHONE>, at home <PHONE>",
        "order 5550142981, phone 5550142982": "order 5550142981, phone <PHONE>",
        "phone 5550142981, order 5550142982, 5550142983": "phone <PHONE>, order 5550142982, 5550142983",
    }
    assert [
        row.text
        for row in detector.redact(create_documents_df(spark, [*expected])).collect()
    ] == [*expected.values()]


def test_redaction_handles_empty_table_and_avoids_python_udfs_and_shuffles(
    spark, detector, capsys
):
    assert detector.redact(create_df(spark, [])).collect() == []
    plan = capture_plan(
        detector.redact(spark.range(3).selectExpr("string(id) AS text")), capsys
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = boosting.fit_trees(features, labels, rounds=10, depth=3)
    margins = boosting.predict_margins(trees, features)
    features_df = create_df(
        spark, [(row,) for row in features.tolist()], "features ARRAY<INT>"
    )
    assert ((margins > 0) == labels).all()
    assert [
        row[0]
        for row in features_df.selectExpr(
            boosting.margin_sql(trees, "features")
        ).collect()
    ] == pytest.approx(margins)


def test_calibration_corrects_overconfidence_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    probabilities = boosting.sigmoid(log_odds)
    labels = rng.random(len(probabilities)) < probabilities
    assert boosting.fit_calibration(3 * log_odds + 3, labels) == pytest.approx(
        (1 / 3, -1), abs=0.05
    )
    assert labels[
        probabilities
        >= boosting.find_threshold_for_precision(probabilities, labels, 0.9)
    ].mean() == pytest.approx(0.905, abs=0.005)
