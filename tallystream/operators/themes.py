"""Grouping files into themes with k-means on their word counts.

Short files share few words, so k-means on raw word vectors tends to end with one huge theme and many
of a single file. The vectors are therefore first projected onto their strongest directions, found
by randomised subspace iteration (Halko, Martinsson and Tropp, 2011). That removes most of the noise,
and leaves k-means a few numbers per file to iterate over instead of the text.

The directions are a table with a row per word, so the vocabulary may be of any size. Only square
matrices as wide as the number of directions leave the cluster.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tallystream.operators.file_words import files_with_words
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize

_REFINEMENT_ITERATIONS = 2
# Terms are scaled to whole numbers, whose sum doesn't depend on the order of addition.
_FIXED_POINT_SCALE = 2**24
# A direction whose squared length is below this share of the greatest is rounding noise.
_EPSILON = 1e-11
_MAX_ITERATIONS = 2000
_FILES_PER_TASK = 200_000
_MIN_TASKS = 8


def cluster_files(
    files: DataFrame, k: int = 12, seed: int = 1, directions: int | None = None
) -> DataFrame:
    """Return (file_path, theme) for the files that have a word, with themes from 0 to `k` - 1.

    `directions` defaults to 2 `k` + 8. k-means runs until its centres stand still, or else raises.
    """
    texts = files_with_words(files).select("file_path", "words")
    file_count = texts.count()
    if k == 1 or file_count == 0:
        return texts.select("file_path", lit(0).alias("theme"))

    axes = [f"d{number}" for number in range(directions or 2 * k + 8)]
    cells = _build_unit_vectors(texts)
    at_random = (
        f"hash(word, {seed}, '{axis}') % {_FIXED_POINT_SCALE} AS {axis}"
        for axis in axes
    )
    points = _weighted_sums(cells.selectExpr("*", *at_random), "file_path", axes)
    for _ in range(_REFINEMENT_ITERATIONS):
        basis = _orthonormalize(
            materialize(
                _weighted_sums(
                    Lookup.of(points).join(cells, ["file_path"]), "word", axes
                )
            ),
            axes,
        )
        points = _weighted_sums(
            Lookup.of(basis).join(cells, ["word"]), "file_path", axes
        )

    # k-means draws its start from each partition in row order. Laying the points out by their
    # path alone makes the grouping independent of how files are stored and of the cluster's size.
    tasks = max(_MIN_TASKS, math.ceil(file_count / _FILES_PER_TASK))
    point = array_to_vector(
        expr(f"transform(array({', '.join(axes)}), x -> x / {_FIXED_POINT_SCALE})")
    ).alias("point")
    points = materialize(
        points.select("file_path", point)
        .repartition(tasks, "file_path")
        .sortWithinPartitions("file_path")
    )
    # The block solver fails when there are fewer distinct points than themes.
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        featuresCol="point",
        predictionCol="theme",
    )
    model = k_means.fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"k-means still moved after {_MAX_ITERATIONS} iterations.")
    return model.transform(points).select("file_path", "theme")


def _build_unit_vectors(texts: DataFrame) -> DataFrame:
    """Return (file_path, word, weight): each file's word counts at Euclidean length 1."""
    counts = materialize(
        texts.select("file_path", explode("words").alias("word"))
        .groupBy("file_path", "word")
        .count()
    )
    lengths = Lookup.of(
        counts.groupBy("file_path").agg(expr("sum(count * count) AS squared_length"))
    )
    # Dividing before the root gives files with proportional counts the very same weights.
    weight = "sqrt(count * count / squared_length) AS weight"
    return materialize(
        lengths.join(counts, ["file_path"]).selectExpr("file_path", "word", weight)
    )


def _weighted_sums(cells: DataFrame, key: str, axes: list[str]) -> DataFrame:
    terms = cells.selectExpr(
        key, *(f"floor(weight * {axis} + 0.5D) AS {axis}" for axis in axes)
    )
    return terms.groupBy(key).sum(*axes).toDF(key, *axes)


def _orthonormalize(basis: DataFrame, axes: list[str]) -> DataFrame:
    """Multiply (word, `axes`) by the inverse root of its Gram matrix.

    The task code is in closures, so that executors don't need this package installed.
    """
    width = len(axes)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[axis].to_numpy() for axis in axes]).astype(
            np.float64
        )

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (rows.T @ rows for rows in map(matrix, batches)), np.zeros((width, width))
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums = (
        basis.mapInArrow(partial_gram, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    gram = sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(width, width)
    squares, vectors = np.linalg.eigh(gram)
    is_real = squares > _EPSILON * squares.max()
    inverse_root = (vectors[:, is_real] / np.sqrt(squares[is_real])) @ vectors[
        :, is_real
    ].T

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.rint(
                _FIXED_POINT_SCALE * inverse_root @ matrix(batch).T
            ).astype(np.int64)
            yield pa.record_batch([batch["word"], *columns], names=["word", *axes])

    return basis.mapInArrow(turned, basis.schema)
