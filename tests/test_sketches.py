"""Check that sketch estimates stay within their error bounds of the exact counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallystream.jobs import summaries
from tallystream.operators.sketches import CountMinSketch
from tallystream.plans.streams.queries import approx_heavy_words
from tallystream.plans.topics.queries import (
    approx_delay_quantiles,
    approx_vocabulary_size,
    approx_word_lookup,
)
from tallystream.sources.records import stream_table
from tallystream.streaming.monitors import HeavyHittersJob
from tests.support import (
    crash_after_write,
    fetch_rows,
    make_records,
    extract_words,
    write_tables,
)


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact_word_counts(tables):
    values = fetch_rows(tables, "SELECT msg_value FROM topic_records")
    return Counter(word for (value,) in values for word in extract_words(value))


def assert_heavy_hitters(heavy_hitters, counts, threshold_divisor):
    total = counts.total()
    assert {row.total_words for row in heavy_hitters} == {total}
    assert {row.word for row in heavy_hitters} >= {
        word for word, count in counts.items() if count * threshold_divisor >= total
    }
    for row in heavy_hitters:
        assert counts[row.word] >= total / threshold_divisor / 2
        assert abs(row.estimate - counts[row.word]) <= total / threshold_divisor / 2


def test_vocabulary_estimates_stay_within_tolerance_on_rerun(spark, tables, output):
    words_by_interval = defaultdict(set)
    for topic, micros, value in fetch_rows(
        tables, "SELECT topic, epoch_us(arrived_at), msg_value FROM topic_records"
    ):
        for word in extract_words(value):
            words_by_interval[topic, micros // 600_000_000 * 600_000].add(word)

    for _ in range(2):
        estimates = sorted(approx_vocabulary_size(spark, tables, output).collect())
        assert [row[:2] for row in estimates] == sorted(words_by_interval)
        cumulative_words = defaultdict(set)
        for row in estimates:
            cumulative_words[row.topic] |= words_by_interval[row[:2]]
            assert row.interval_words == pytest.approx(
                len(words_by_interval[row[:2]]), rel=0.05, abs=2
            )
            assert row.cumulative_words == pytest.approx(
                len(cumulative_words[row.topic]), rel=0.05, abs=2
            )
    assert (
        summaries.VOCABULARY_SKETCHES.at(spark, output)
        .read()
        .filter("length(sketch) > 17000")
        .isEmpty()
    )


def test_word_lookups_never_underestimate_and_rarely_exceed_error_bound(spark, tables):
    counts = exact_word_counts(tables)
    estimates = approx_word_lookup(spark, tables).collect()
    lookup_words = fetch_rows(
        tables, "SELECT DISTINCT word FROM count_writes WHERE word IS NOT NULL"
    )
    assert sorted(row[:1] for row in estimates) == sorted(lookup_words)
    errors = [estimate - counts[word] for word, estimate in estimates]
    assert min(errors) >= 0
    assert sum(
        error <= math.ceil(counts.total() / 10_000) for error in errors
    ) >= 0.99 * len(errors)


def test_saturated_count_min_sketch_has_fixed_size_and_never_underestimates(spark):
    counts_df = spark.range(2000).selectExpr("'w' || id AS word", "id AS count")
    count_min = CountMinSketch(depth=3, width=50)
    sketch_df = count_min.build(counts_df)
    assert sketch_df.count() == 150
    assert (
        count_min.estimate(sketch_df, counts_df)
        .join(counts_df, "word")
        .filter("estimate >= count")
        .count()
        == 2000
    )


def test_heavy_hitters_are_within_error_bounds(spark, tables):
    assert_heavy_hitters(
        approx_heavy_words(spark, tables).collect(), exact_word_counts(tables), 1000
    )


def test_heavy_hitters_across_micro_batches_with_distribution_shift_and_crash(
    spark, tmp_path, output
):
    rng = random.Random(3)
    job = HeavyHittersJob(spark, output, one_in=10)
    for batch_id in range(4):
        words = ["steady"] * 70 + [
            f"burst{batch_id}x{n}" for n in range(25) for _ in range(rng.randint(5, 20))
        ]
        words += ["late"] * (220 if batch_id == 3 else 3)
        tables = write_tables(
            tmp_path, topic_records=make_records(" ".join(words).encode())
        )
        if batch_id == 1:
            with crash_after_write(1):
                job.run(stream_table(spark, tables))
        assert job.run(stream_table(spark, tables)).summary.read().count() <= 21
    heavy_hitters = job.heavy_words().collect()
    assert {row.word for row in heavy_hitters} == {"steady", "late"}
    assert_heavy_hitters(heavy_hitters, exact_word_counts(tables), 10)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, tables):
    delays = defaultdict(list)
    timestamps_sql = "SELECT topic, epoch_us(arrived_at), epoch_us(created_at) FROM topic_records WHERE created_at IS NOT NULL"
    for topic, arrived_us, created_us in fetch_rows(tables, timestamps_sql):
        delays[topic].append(arrived_us // 1000 - created_us // 1000)

    quantiles = approx_delay_quantiles(spark, tables).collect()
    expected = [
        (topic, percentile, len(delays[topic]))
        for topic in sorted(delays)
        for percentile in (50, 95, 99)
    ]
    assert sorted(row[:3] for row in quantiles) == expected
    for topic, percentile, record_count, delay in quantiles:
        assert delay in delays[topic]
        assert (
            100 * sum(other < delay for other in delays[topic])
            <= (percentile + 0.5) * record_count
        )
        assert (
            100 * sum(other <= delay for other in delays[topic])
            >= (percentile - 0.5) * record_count
        )
