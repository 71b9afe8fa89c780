"""Filters URLs by rules and by the reputation of their hosts, in SQL functions alone.

A host's rate of bad pages has a beta prior centred on its registered domain's rate, that on its
suffix's, and that on the overall rate. Each level's prior is as strong as the spread among that
level's members suggests, which is empirical Bayes. A host is blocked only if even the lower bound of
its rate is too high, so a few bad pages condemn no one, and a new host of a bad domain is known.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from tallystream.llm.expressions import quoted, sanitize_text
from tallystream.operators.joins import Lookup
from tallystream.scratch import materialize

# Common public suffixes of two labels. Any other host's suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.id",
    "co.il",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.sg",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# A prior counts as this many pages at least and at most, and as the last if no spread can be measured.
_MIN_STRENGTH = 2
_MAX_STRENGTH = 1000
_DEFAULT_STRENGTH = 10


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for the paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BlockingPolicy:
    """When a host is blocked."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES

    max_odds_ratio: float | None = None
    """For labels that mark few pages: a rate is also too high above this many times the overall odds."""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    caution: BlockingPolicy = BlockingPolicy(),
    *,
    url: str = "url",
) -> DataFrame:
    """Add host, path, rule, verdict, bad_rate and bad_rate_bound, learning from (url, is_bad) `outcomes`.

    The longest rule that fits decides; of equally long ones that with the longer host, then one that
    blocks. Without one, the verdict is 'block' if the bound exceeds what `caution` permits, else 'allow'.

    A URL that is null or has no `://` has an empty host and path, and the empty host has a reputation
    like any other. Null outcomes teach nothing, repeated ones count each time, and without any all
    is allowed. URLs of any length are taken whole. All rows stay, repeated ones too, and all columns
    but those named like the results. An empty table gives an empty table.
    """
    host, path = extract_host(url), extract_path(url)
    located = pages.withColumns({"host": host, "path": path}).drop(
        "bad_rate", "bad_rate_bound"
    )
    labelled = outcomes.select(
        extract_host("url").alias("host"), col("is_bad").cast("boolean")
    )
    reputations = compute_host_reputations(
        labelled.unionByName(located.select("host"), allowMissingColumns=True), caution
    )
    hosts = Lookup.of(reputations.drop("domain", "suffix"))
    rated = hosts.select("host", "bad_rate", "bad_rate_bound").join(
        located, ["host"], "left"
    )

    rule = _match_rule(rules)
    by_reputation = when(
        col("bad_rate_bound") > _compute_bad_rate_threshold(hosts.rows, caution),
        "block",
    ).otherwise("allow")
    judged = rated.select(*map(quoted, located.columns), "bad_rate", "bad_rate_bound")
    return judged.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], by_reputation)}
    )


def compute_host_reputations(
    outcomes: DataFrame, caution: BlockingPolicy = BlockingPolicy()
) -> DataFrame:
    """From (host, is_bad), return (host, domain, suffix, n_labelled, n_bad, bad_rate, bad_rate_bound).

    The rate is the posterior mean. The bound is Wilson's lower one, for as many pages as would give
    the posterior's variance, which includes the doubt about the levels above.
    """
    counts = outcomes.groupBy("host").agg(
        count("is_bad").alias("n"), count_if("is_bad").alias("bad")
    )
    hosts = materialize(
        counts.withColumns(_domain_columns(caution.two_label_suffixes)).withColumn(
            "world", lit(0)
        )
    )

    def totals(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")
        )

    level = totals("world").selectExpr(
        "world",
        "(bad + 1) / (n + 2) AS mean",
        "mean * (1 - mean) / (n + 3) AS variance",
    )
    for parent, members in (
        ("world", totals("world", "suffix")),
        ("suffix", totals("suffix", "domain")),
        ("domain", hosts),
    ):
        priors = Lookup.of(
            level.selectExpr(parent, "mean AS prior", "variance AS prior_variance")
        )
        level = _add_posterior(priors.join(members, [parent]), parent)

    deviations = NormalDist().inv_cdf(caution.confidence)
    doubt = expr(
        f"coalesce(try_divide({deviations**2}D * variance, mean * (1 - mean)), 0)"
    )
    bound = "(mean + doubt / 2 - sqrt(doubt * mean * (1 - mean) + pow(doubt / 2, 2))) / (1 + doubt)"
    return level.withColumn("doubt", doubt).selectExpr(
        "host",
        "domain",
        "suffix",
        "n AS n_labelled",
        "bad AS n_bad",
        "mean AS bad_rate",
        f"{bound} AS bad_rate_bound",
    )


def label_by_content(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    max_symbol_share: float = 0.05,
) -> DataFrame:
    """Make (url, is_bad) outcomes for a crawl that nobody has labelled.

    A page is bad if it shows no text, or if too much of that is symbols that prose seldom has. A
    null page has no outcome.
    """
    markup = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
    shown = pages.select(
        col(quoted(url)).alias("url"),
        regexp_replace(quoted(html), markup, "").alias("shown"),
    )
    symbols = regexp_count("shown", lit(r"[!#$%&*|^~]"))
    return shown.select(
        "url", (symbols >= max_symbol_share * length(trim("shown"))).alias("is_bad")
    )


def extract_host(url: str) -> Column:
    """What follows a URL column's first `://` up to `/`, `?` or `#`, with A to Z in lower case."""
    return translate(
        regexp_extract(sanitize_text(url), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def extract_path(url: str) -> Column:
    """What follows the host, up to `?` or `#`."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def _compute_bad_rate_threshold(
    reputations: DataFrame, caution: BlockingPolicy
) -> float:
    if caution.max_odds_ratio is None:
        return caution.max_bad_rate
    overall_odds = reputations.selectExpr(
        "coalesce((sum(n_bad) + 1) / (sum(n_labelled - n_bad) + 1), 1D)"
    ).first()[0]
    odds = caution.max_odds_ratio * overall_odds
    return min(caution.max_bad_rate, odds / (1 + odds))


def _add_posterior(members: DataFrame, parent: str) -> DataFrame:
    """Add the posterior `mean` and `variance` to counts that have their parent's as a prior."""
    strength = _estimate_prior_strength(members, parent)
    return members.selectExpr(
        "*",
        f"(bad + {strength}D * prior) / (n + {strength}D) AS mean",
        f"mean * (1 - mean) / (n + {strength}D + 1) + pow({strength}D / (n + {strength}D), 2) * prior_variance AS variance",
    )


def _estimate_prior_strength(members: DataFrame, parent: str) -> float:
    """Estimate by the method of moments how much more siblings differ than binomial noise explains.

    With correlation c = 1 / (strength + 1), a family's chi-square has the expectation
    (siblings - 1) + c * (pages - sum of squared pages / pages - siblings + 1).
    """
    families = (
        members.filter("n > 0")
        .groupBy(parent)
        .agg(
            expr("sum(bad) / sum(n) AS rate"),
            expr("sum(pow(bad, 2) / n) - pow(sum(bad), 2) / sum(n) AS scatter"),
            expr("count(*) - 1 AS freedom"),
            expr("sum(n) - sum(pow(n, 2)) / sum(n) AS pages"),
        )
    )
    excess = "sum(scatter - rate * (1 - rate) * freedom)"
    scale = "sum(rate * (1 - rate) * (pages - freedom))"
    correlation = families.selectExpr(
        f"if({scale} > 1e-9, {excess} / {scale}, NULL)"
    ).first()[0]
    if correlation is None:
        return _DEFAULT_STRENGTH
    return round(
        max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH), 6
    )


def _domain_columns(two_label_suffixes: Sequence[str]) -> dict[str, Column]:
    """A host's registered domain and suffix, ignoring user, port and final dot. An address is its own domain."""
    name = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_address = name.rlike(r"^(\[.*|[0-9.]+\z)")
    one, two, three = (substring_index(name, ".", -labels) for labels in (1, 2, 3))
    is_long = two.isin(list(two_label_suffixes))
    return {
        "domain": when(is_address, name).when(is_long, three).otherwise(two),
        "suffix": when(is_address | two.rlike(r"^[0-9.]+\z"), "")
        .when(is_long, two)
        .otherwise(one),
    }


def _match_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule allows or blocks; it can't {unknown.pop()}.")
    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    dotted = concat(lit("."), "host")
    choices = (
        when(
            dotted.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    )
    return coalesce(*choices, lit(None).cast("struct<name: string, verdict: string>"))
