"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram binds its letter vectors by permuting each
by its position and multiplying them. A text vector is the sum of its trigram vectors, and a language
vector is the sum of its text vectors.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from tallystream.llm.expressions import quoted, unique_column_name, sanitize_text
from tallystream.llm.tasks import iter_with_memory_release, iter_slices
from tallystream.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 512 * 1024
_SLICE_ROWS = 256
_TRIGRAMS_PER_BLOCK = 4096
_DIMENSIONS_PER_MATMUL = 512
# Cosine similarity between unrelated vectors is noise; a match must exceed this many standard deviations.
_NOISE_STDDEVS = 3
# Quartiles are unreliable for smaller samples, so such length buckets fall back to the threshold for shorter texts.
_MIN_TEXTS_FOR_QUARTILES = 10


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages, in alphabetical order, and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    thresholds: tuple[tuple[int, float], ...] = ()
    """Calibrated (length bucket, score) pairs. Texts in that bucket or a longer one must exceed the score."""

    alphabet: frozenset[str] = frozenset()
    """Letters seen during calibration in labelled texts that score above the noise level."""

    @property
    def noise_level(self) -> float:
        """The noise floor: a score rarely reached by a text that shares no trigram with any language."""
        return _NOISE_STDDEVS / self.prototypes.shape[1] ** 0.5

    def predict(self, texts: list[str]) -> pa.Array:
        """Return each text's nearest language and its cosine similarity."""
        vectors = sum_trigram_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        similarities = np.einsum("td,ld->tl", _l2_normalize(vectors), self.prototypes)
        labels = np.where(
            vectors.any(axis=1),
            np.array(self.languages)[similarities.argmax(axis=1)],
            UNDETERMINED,
        )
        columns = [
            pa.array(labels.tolist(), pa.string()),
            pa.array(similarities.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def assess(self, texts: list[str]) -> pa.Array:
        """Return each text's score, distinct letters, length bucket (bit length of its letter count) and threshold."""
        rows = []
        for text, score in zip(texts, self.predict(texts).field("score").to_pylist()):
            code_points, counts = np.unique(
                np.frombuffer(text.lower().encode("utf-32-le"), "<u4"),
                return_counts=True,
            )
            letter_counts = {
                char: count
                for char, count in zip(map(chr, code_points.tolist()), counts.tolist())
                if char.isalpha()
            }
            length_class = sum(letter_counts.values()).bit_length()
            threshold = max(
                (
                    cutoff
                    for min_class, cutoff in self.thresholds
                    if min_class <= length_class
                ),
                default=self.noise_level,
            )
            if self.alphabet.isdisjoint(letter_counts):
                threshold = max(threshold, self.noise_level)
            rows.append(
                {
                    "score": score,
                    "letters": "".join(letter_counts),
                    "length_class": length_class,
                    "threshold": threshold,
                }
            )
        return pa.RecordBatch.from_pylist(rows).to_struct_array()


def fit_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    dimensions: int = 2048,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per language from all labelled texts, shuffling only per-task partial sums.

    Rows with no label or no letters are ignored, and duplicate rows each count. Raises ValueError
    for more than `max_languages` labels, since the prototypes must fit in every task's memory.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("The dimensions must be a multiple of 8, and 64 at least.")
    labelled = docs.select(
        col(quoted(label)).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
    )
    sums = (
        labelled.filter("label IS NOT NULL")
        .mapInArrow(
            partial(_sum_by_label, dimensions), "label STRING, vector ARRAY<BIGINT>"
        )
        .selectExpr("label", "posexplode(vector) AS (axis, value)")
        .groupBy("label", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("label")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS vector"))
    )
    language_rows = sorted(sums.orderBy("label").take(max_languages + 1))
    if len(language_rows) > max_languages:
        raise ValueError(
            f"The column {label} holds more than {max_languages} languages."
        )
    vectors = np.array([row.vector for row in language_rows], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles(
        tuple(row.label for row in language_rows), _l2_normalize(vectors)
    )


def calibrate(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageProfiles:
    """Fit a score threshold for each power-of-two bucket of letter count, using all labelled texts.

    A score is rejected if it is both below half the median and an outlier by Tukey's rule. Scores of
    very short texts vary so much that none may qualify; only an unknown script then causes rejection.
    """
    if not profiles.languages:
        return profiles
    labelled = docs.filter(col(quoted(label)).isNotNull())
    scores = materialize(
        labelled.select(_assessment_column(profiles, text).alias("found")).select(
            "found.*"
        )
    ).filter("length_class > 0")
    bucket_thresholds = (
        scores.groupBy("length_class")
        .agg(
            F.count("*").alias("n"),
            expr("percentile(round(score, 3), array(0.25, 0.5, 0.75)) AS q"),
        )
        .filter(col("n") >= _MIN_TEXTS_FOR_QUARTILES)
        .selectExpr(
            "length_class", "greatest(0D, least(q[1] / 2, q[0] - 1.5 * (q[2] - q[0])))"
        )
    )
    letters = (
        scores.filter(col("score") > profiles.noise_level)
        .selectExpr("explode(split(letters, ''))")
        .distinct()
    )
    thresholds = tuple(sorted(map(tuple, bucket_thresholds.collect())))
    return replace(
        profiles,
        thresholds=thresholds,
        alphabet=frozenset(row[0] for row in letters.collect()),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (cosine similarity clipped at 0), based only on each row's full text.

    Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles` is
    empty. Ties resolve to the first language. Preserves all rows, including duplicates, and
    overwrites the output columns if they exist. Empty input returns an empty DataFrame.
    """
    fields = {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    return docs.withColumn("lang_pred", _prediction_column(profiles, text)).withColumns(
        fields
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    min_score: float | None = None,
) -> DataFrame:
    """Filter to rows that score above `min_score`, which defaults to the threshold for their length.

    Thresholds come from `calibrate`. Uncalibrated profiles use the noise level, which only separates
    scripts. Texts with no letters are always dropped. If `profiles` is empty, all other rows are kept.
    """
    if not profiles.languages:
        return docs.filter(sanitize_text(text).rlike(r"\p{L}"))
    temp_column = unique_column_name(docs, "found")
    assessment = col(temp_column)
    scored_docs = docs.withColumn(temp_column, _assessment_column(profiles, text))
    return scored_docs.filter(
        assessment["score"]
        > (assessment["threshold"] if min_score is None else min_score)
    ).drop(temp_column)


def sum_trigram_vectors(
    texts: list[str], group_indices: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum trigram vectors by group, accumulating `texts[i]` into output row `group_indices[i]`.

    Texts are lowercased and non-letters are treated as spaces. One trigram is centred on each letter.
    Each distinct trigram is bound once and weighted by its count, making the sum a matrix product.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = [
        " ",
        *filter(str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points)))),
    ]
    letter_id_lookup = np.zeros(code_points.max() + 1, np.int64)
    letter_id_lookup[list(map(ord, alphabet))] = range(len(alphabet))
    letter_ids = letter_id_lookup[code_points]

    is_letter = letter_ids[1:-1] > 0
    trigram_codes = (letter_ids[:-2] * len(alphabet) + letter_ids[1:-1]) * len(
        alphabet
    ) + letter_ids[2:]
    trigrams = pa.array(trigram_codes[is_letter]).dictionary_encode()
    unique_trigrams = trigrams.dictionary.to_numpy()
    indices = trigrams.indices.to_numpy()
    row_indices = np.repeat(group_indices, list(map(len, padded)))[1:-1][is_letter]

    letter_bits = np.array([letter_vector(letter, dimensions) for letter in alphabet])
    vectors = np.zeros((group_indices.max() + 1, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BLOCK):
        block = unique_trigrams[start : start + _TRIGRAMS_PER_BLOCK]
        flat_indices = (row_indices * len(block) + (indices - start))[
            (indices >= start) & (indices < start + len(block))
        ]
        counts = np.bincount(flat_indices, minlength=len(vectors) * len(block)).reshape(
            len(vectors), -1
        )
        weights = counts.astype(np.float32)
        column_chunks = np.hsplit(
            _bind_trigrams(letter_bits, block),
            range(_DIMENSIONS_PER_MATMUL, dimensions, _DIMENSIONS_PER_MATMUL),
        )
        negative_counts = np.hstack(
            [weights @ chunk.astype(np.float32) for chunk in column_chunks]
        )
        vectors += counts.sum(axis=1, keepdims=True) - 2 * negative_counts
    return vectors


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom vector as packed bits, where 1 encodes -1. Deterministic across tasks."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def _bind_trigrams(letter_bits: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    """Bind each trigram's packed letter vectors, using XOR to multiply and a one-byte rotation to permute."""
    first, middle, last = np.unravel_index(trigrams, (len(letter_bits),) * 3)
    trigram_bits = (
        np.roll(letter_bits, 2, axis=1)[first]
        ^ np.roll(letter_bits, 1, axis=1)[middle]
        ^ letter_bits[last]
    )
    return np.unpackbits(trigram_bits, axis=1)


def _sum_by_label(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in iter_with_memory_release(batches):
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
            labels = batch["label"][row_slice].dictionary_encode()
            vectors = sum_trigram_vectors(
                batch["text"][row_slice].to_pylist(),
                labels.indices.to_numpy(),
                dimensions,
            )
            for label, vector in zip(
                labels.dictionary.to_pylist(), vectors.astype(np.int64)
            ):
                sums[label] += vector
    for label, vector in sums.items():
        if vector.any():
            yield pa.record_batch({"label": [label], "vector": [vector]})


def _prediction_column(profiles: LanguageProfiles, text: str) -> Column:
    if not profiles.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return _apply_sliced_udf(profiles.predict, "lang_pred STRING, score DOUBLE", text)


def _assessment_column(profiles: LanguageProfiles, text: str) -> Column:
    return _apply_sliced_udf(
        profiles.assess,
        "score DOUBLE, letters STRING, length_class BIGINT, threshold DOUBLE",
        text,
    )


def _apply_sliced_udf(
    score_fn: Callable[[list[str]], pa.Array], return_type: str, text: str
) -> Column:
    def language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for row_slice in iter_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
                yield score_fn(texts[row_slice].to_pylist())

    return arrow_udf(language_udf, return_type)(sanitize_text(text))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
