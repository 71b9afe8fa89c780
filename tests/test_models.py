"""Tests for level classification, theme clustering and template mining. All messages built here are synthetic."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallystream.operators.templates import FREE_TEXT
from tallystream.plans.text.queries import file_theme_clusters
from tallystream.plans.topics.queries import level_classifier, message_templates
from tests.support import (
    MINUTE,
    Record,
    assert_rows,
    fetch_rows,
    make_text_files,
    make_records,
    extract_words,
    write_tables,
)


def read_json_messages(tables):
    columns = "topic, partition_id, msg_offset, epoch_us(arrived_at), msg_value"
    for *key, arrived_at_us, value in fetch_rows(
        tables, f"SELECT DISTINCT {columns} FROM topic_records WHERE msg_value NOT NULL"
    ):
        try:
            message = json.loads(value.decode())
        except ValueError:
            continue
        if isinstance(message, dict) and isinstance(message.get("text"), str):
            label = message["level"] if isinstance(message.get("level"), str) else None
            yield tuple(key), label, extract_words(
                message["text"]
            ), label is not None and arrived_at_us // MINUTE % 5 != 0


def reference_naive_bayes(examples):
    label_counts = Counter()
    word_counts = defaultdict(Counter)
    for label, words in examples:
        label_counts[label] += 1
        word_counts[label].update(words)
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        label: word_counts[label].total() + len(vocabulary) for label in label_counts
    }

    def score_labels(words):
        known_words = [word for word in words if word in vocabulary]
        return {
            label: math.log(label_counts[label])
            + sum(
                math.log((word_counts[label][word] + 1) / smoothed_totals[label])
                for word in known_words
            )
            for label in label_counts
        }

    return score_labels


@pytest.mark.parametrize("fixture", ["larger_tables", "awkward_tables"])
def test_predictions_match_reference_naive_bayes(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    messages = list(read_json_messages(tables))
    score_labels = reference_naive_bayes(
        (label, words) for _, label, words, is_training in messages if is_training
    )
    expected = {
        key: (label, score_labels(words))
        for key, label, words, is_training in messages
        if not is_training
    }

    predictions = level_classifier(spark, tables).collect()
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    for row in predictions:
        label, scores = expected[row[:3]]
        assert row.label == label
        assert scores[row.predicted] == pytest.approx(max(scores.values()), abs=1e-6)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        topic_records=make_records(
            b'{"level":"INFO","text":"held out"}', b'{"text":""}'
        ),
    )
    assert_rows(
        level_classifier(spark, tables).select("label", "predicted"),
        [("INFO", None), (None, None)],
    )


def test_predicts_majority_class_when_vocabulary_is_empty(spark, tmp_path):
    values = [
        b'{"level":"WARN","text":""}',
        b'{"level":"WARN","text":"!"}',
        b'{"level":"INFO","text":""}',
    ]
    records = [
        record._replace(arrived_at=MINUTE)
        for record in make_records(*values, b'{"text":"unseen"}')
    ]
    assert_rows(
        level_classifier(spark, write_tables(tmp_path, topic_records=records)).select(
            "predicted"
        ),
        [("WARN",)],
    )


def cosine_similarities(texts):
    """Return the pairwise cosine similarities of the texts' word count vectors."""
    word_counts = [Counter(extract_words(text)) for text in texts]
    word_index = {word: i for i, word in enumerate(set().union(*word_counts))}
    vectors = np.zeros((len(texts), len(word_index)))
    for vector, counts in zip(vectors, word_counts):
        vector[[word_index[word] for word in counts]] = list(counts.values())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors @ vectors.T


def gain(similarities, labels):
    cluster_blocks = [
        similarities[np.ix_(labels == cluster, labels == cluster)]
        for cluster in set(labels)
    ]
    return sum(
        block.sum() / len(block) for block in cluster_blocks
    ) - similarities.sum() / len(similarities)


def k_means(similarities, k, rng):
    """Run Lloyd's algorithm with k-means++ initialization until convergence."""
    seed_indices = [rng.integers(len(similarities))]
    while len(seed_indices) < k:
        distances = np.maximum(1 - similarities[:, seed_indices].max(axis=1), 0)
        seed_indices.append(
            rng.choice(len(similarities), p=distances / distances.sum())
        )
    labels = similarities[:, seed_indices].argmax(axis=1)
    while True:
        centroid_weights = np.array(
            [
                (labels == cluster) / (labels == cluster).sum()
                for cluster in sorted(set(labels))
            ]
        ).T
        new_labels = (
            2 * similarities @ centroid_weights
            - np.diag(centroid_weights.T @ similarities @ centroid_weights)
        ).argmax(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels


@pytest.mark.parametrize("fixture", ["sample_tables", "larger_tables"])
def test_clustering_gain_is_comparable_to_reference_k_means(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    files = dict(
        row
        for row in fetch_rows(tables, "SELECT file_path, file_text FROM text_files")
        if extract_words(row[1])
    )
    cluster_by_path = dict(file_theme_clusters(spark, tables).collect())
    assert cluster_by_path.keys() == files.keys()
    assert set(cluster_by_path.values()) <= set(range(12))

    similarities = cosine_similarities(list(files.values()))
    rng = np.random.default_rng(0)
    baseline_gain = np.median(
        [gain(similarities, k_means(similarities, 12, rng)) for _ in range(15)]
    )
    assert (
        gain(similarities, np.array([cluster_by_path[path] for path in files]))
        >= 0.9 * baseline_gain
    )


def test_clusters_are_independent_of_row_order_and_file_layout(
    spark, sample_tables, tmp_path
):
    files = fetch_rows(
        sample_tables,
        "SELECT file_path, file_text, 0 FROM text_files ORDER BY hash(file_path)",
    )
    for part in (files[:7], files[7:]):
        write_tables(tmp_path, text_files=part)
    expected = file_theme_clusters(spark, sample_tables, k=4).collect()
    assert_rows(file_theme_clusters(spark, str(tmp_path), k=4), expected)


def test_files_with_proportional_word_counts_share_cluster_even_with_large_k(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        text_files=make_text_files("other", *("a b " * n for n in range(1, 9)), "!"),
    )
    cluster_by_path = dict(file_theme_clusters(spark, tables).collect())
    assert sorted(Counter(cluster_by_path.values()).values()) == [1, 8]


def test_templates_mask_numbers_and_variable_words(spark, tmp_path):
    rng = random.Random(5)

    def random_word(letters="abcdefghijklmnopqrstuvwxyz", length=7):
        return "".join(rng.choices(letters, k=length))

    message_factories = {
        "user <*> signed in from <*> after <*>": lambda: f"user {random_word()} signed  in from 192.0.2.1 after 31ms",
        "moved <*> to <*> for storage": lambda: f"moved {random_word('ab', 4)} to {random_word()}\tfor storage",
        "job=<*> done": lambda: "job=abcdefab-abcd-4bcd-abcd-abcdefabcdef done",
        FREE_TEXT: lambda: " ".join(
            ["the", *(random_word() for _ in range(rng.randint(2, 9)))]
        ),
    }
    records = [Record(msg_offset=-1)]
    expected = Counter()
    for offset in range(800):
        template = rng.choice(list(message_factories))
        minute = rng.randint(0, 2)
        text = message_factories[template]()
        value = rng.choice([text, json.dumps({"level": "INFO", "text": text})]).encode()
        records.append(
            Record(msg_value=value, msg_offset=offset, arrived_at=minute * MINUTE)
        )
        expected[template, (minute + 1) * 60_000] += 1

    counts = message_templates(
        spark, write_tables(tmp_path, topic_records=records)
    ).collect()
    assert {
        (row.template, row.batch_time_ms): row.messages for row in counts
    } == expected
    assert len(
        {(row.template_id, row.template, row.total_messages) for row in counts}
    ) == len(message_factories)


def test_templates_account_for_every_message(spark, awkward_tables):
    counts = message_templates(spark, awkward_tables).collect()
    [(message_count,)] = fetch_rows(
        awkward_tables, "SELECT count(msg_value) FROM topic_records"
    )
    assert sum(row.messages for row in counts) == message_count
    assert all(row.total_messages >= 5 for row in counts)


def test_templates_normalize_formats_and_use_placeholders_for_malformed_messages(
    spark, tmp_path
):
    text = "cache warmed up"
    # The malformed JSON value is intentionally truncated.
    values = [
        json.dumps({"text": text}),
        f"INFO {text}",
        f"[WARN] {text}",
        '{"level":"INFO","so',
        '{"a":1}',
        " ",
        "lone",
    ]
    tables = write_tables(
        tmp_path, topic_records=make_records(*(value.encode() for value in 5 * values))
    )
    assert_rows(
        message_templates(spark, tables).select("template", "messages"),
        [
            (text, 15),
            ("<broken JSON>", 5),
            ("<JSON without text>", 5),
            ("<blank>", 5),
            (FREE_TEXT, 5),
        ],
    )
