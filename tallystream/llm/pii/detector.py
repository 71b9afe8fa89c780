"""Detects and redacts PII using only built-in SQL functions, with no shuffles or Python UDFs."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystream.llm.expressions import (
    let,
    quoted,
    cumulative_sql,
    unique_column_name,
    sanitize_text_sql,
)
from tallystream.llm.pii import boosting
from tallystream.llm.pii.candidates import FEATURE_VECTOR, KINDS, candidates_sql

_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class Detector:
    """A PII detector made of boosted trees, Platt scaling coefficients and a probability threshold per kind.

    `find` and `redact` process texts of any length without truncation, detect nothing in null or empty
    texts, and preserve every row, including duplicates. Empty input gives empty output.
    """

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_candidates: int = 50_000,
        precision: float = 0.97,
        rounds: int = 30,
        depth: int = 5,
    ) -> "Detector":
        """Train on (text, spans: [(kind, start, end)]); a candidate is positive if it exactly matches a span.

        At most `max_candidates` candidates are used, sampled by a hash of their source text. About a
        quarter of the texts are held out to calibrate the trees and tune the thresholds for `precision`.
        """
        is_positive = "exists(spans, s -> s.kind = found.kind AND s.start = found.start AND s.end = found.end)"
        sample = (
            examples.selectExpr(
                "xxhash64(text) AS draw",
                "spans",
                f"explode_outer({candidates_sql(sanitize_text_sql('text'))}) AS found",
            )
            .filter("NOT found.is_certain")
            .selectExpr(
                "draw",
                "found.start",
                "found.kind",
                f"coalesce({is_positive}, false)",
                FEATURE_VECTOR,
            )
            .orderBy("draw", "start", "kind")
            .take(max_candidates)
        )
        if len({row.draw % _HOLDOUT_MODULUS == 0 for row in sample}) < 2:
            raise ValueError("The examples hold too few candidates to learn from.")
        text_hashes, _, kinds, labels, features = map(np.array, zip(*sample))
        is_holdout = text_hashes % _HOLDOUT_MODULUS == 0

        trees = boosting.fit_trees(
            features[~is_holdout], labels[~is_holdout], rounds=rounds, depth=depth
        )
        margins = boosting.predict_margins(trees, features)
        slope, intercept = boosting.fit_calibration(
            margins[is_holdout], labels[is_holdout]
        )
        probabilities = boosting.sigmoid(slope * margins + intercept)
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
        thresholds = {
            kind: boosting.find_threshold_for_precision(
                probabilities[mask], labels[mask], precision
            )
            for kind, mask in holdout_masks.items()
        }
        return cls(trees, slope, intercept, thresholds)

    def find(
        self, docs: DataFrame, *, text: str = "text", spans: str = "spans"
    ) -> DataFrame:
        """Add or replace the `spans` column: [(kind, start, end, score, is_certain)], sorted by start.

        Offsets are in code points and `end` is exclusive. Rule-based matches that pass `certain_if` are
        marked certain and always included. Any other candidate must meet its kind's threshold and not
        be contained in another span. Among spans with identical offsets, the highest-scoring one is kept.
        """
        for step in (
            candidates_sql(sanitize_text_sql(text)),
            self._chosen(quoted(spans)),
            _drop_covered_spans_sql(quoted(spans)),
        ):
            docs = docs.withColumn(spans, expr(step))
        return docs

    def redact(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Replace each span with a tag such as `<EMAIL>`; overlapping spans are merged under the first one's tag.

        Texts without spans, including nulls, and all other columns are unchanged.
        """
        spans = unique_column_name(docs, "spans")
        redacted = f"if(size({spans}) = 0, {quoted(text)}, {_redact_sql(sanitize_text_sql(text), spans)})"
        with_spans = self.find(docs, text=text, spans=spans)
        return with_spans.withColumn(text, expr(redacted)).drop(spans)

    def _chosen(self, candidates: str) -> str:
        margin = let(
            boosting.margin_sql(self.trees, "features"), features=FEATURE_VECTOR
        )
        score = f"if(found.is_certain, 1D, 1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D))))"
        scored = f"transform({candidates}, found -> struct(found.kind, found.start, found.end, {score} AS score, found.is_certain))"
        thresholds = ", ".join(
            f"'{kind}', {threshold!r}D" for kind, threshold in self.thresholds.items()
        )
        return f"filter({scored}, span -> span.is_certain OR span.score >= map({thresholds})[span.kind])"


def _drop_covered_spans_sql(spans: str) -> str:
    ordered = f"sort_array(transform({spans}, span -> struct(span.start, -span.end, NOT span.is_certain, -span.score, span))).span"
    return let(
        "filter(ordered, (span, no) -> span.is_certain OR span.end > reach[no])",
        ordered=ordered,
        reach=_running_max_end_sql("ordered"),
    )


def _redact_sql(text: str, spans: str) -> str:
    """Return SQL that replaces spans with tags. UTF-32 allows random access, so this stays cheap with many spans."""

    def substring_sql(start: str, end: str) -> str:
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return f"decode(concat(X'0000FEFF', substring(input.wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    redacted_segment = f"if(span.start < reach[no], '', concat({substring_sql('reach[no]', 'span.start')}, '<', upper(span.kind), '>'))"
    suffix = substring_sql("element_at(reach, -1)", "int(length(input.wide) DIV 4)")
    return let(
        f"concat_ws('', transform(input.spans, (span, no) -> {redacted_segment}), {suffix})",
        input=f"struct(encode({text}, 'UTF-32') AS wide, {spans} AS spans)",
        reach=_running_max_end_sql("input.spans"),
    )


def _running_max_end_sql(spans: str) -> str:
    """Return SQL for the running maximum end offset before each span, followed by the overall maximum."""
    return cumulative_sql(f"{spans}.end", "greatest(so_far, number)")
