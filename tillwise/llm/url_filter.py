"""URL filtering with allow/block rules, falling back to boosted trees when no rule matches.

Features, training and scoring use only built-in functions. Scoring is one pass with no shuffle.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from tillwise.llm.boosting import BoostedTrees, bin_feature, fit_boosted_trees
from tillwise.llm.expressions import let
from tillwise.sources.scratch import working_tables

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20
# Features are staged in the score column and then overwritten, to avoid column name collisions.
_SCORE_COLUMN = "p_block"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class SuffixStatistics:
    """Total and blocked counts of labelled URLs for common host suffixes (top-level domains)."""

    counts: Mapping[str, tuple[int, int]]

    def features(self, suffix: Column) -> dict[str, Column]:
        """Return frequency and block rate features. Unseen suffixes get the overall block rate."""
        total_urls, total_blocked = (
            sum(pair[i] for pair in self.counts.values()) for i in (0, 1)
        )
        overall_rate = total_blocked / max(total_urls, 1)
        entries = ", ".join(
            f"'{name}', array{pair}" for name, pair in self.counts.items()
        )
        lookup = expr(f"map({entries})").cast("map<string, array<long>>")
        n_urls, n_blocked = (
            coalesce(try_element_at(lookup, suffix)[i], lit(0)) for i in (0, 1)
        )
        return {
            "suffix_frequency": 8 * log1p(n_urls),
            "suffix_block_rate": 255
            * (n_blocked + _SUFFIX_PRIOR * overall_rate)
            / (n_urls + _SUFFIX_PRIOR),
        }


@dataclass(frozen=True)
class UrlModel:
    """A boosted tree model that predicts a URL's block probability from its lexical features."""

    suffixes: SuffixStatistics
    trees: BoostedTrees

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``p_block`` and ``verdict``.

        The longest matching rule applies, with ties going to block rules. If none matches, the URL
        is blocked when ``p_block`` exceeds ``threshold``. Rules are inlined in the query plan, so
        use them for manual overrides and put large blocklists in the training labels.

        Each row is classified independently. A null URL is treated as empty, and a URL without
        ``://`` has an empty host and path.
        """
        host, path = col("host"), col("path")
        rules_by_priority = sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
        )
        null_string = lit(None).cast("string")
        rule_names = [
            when(rule.fits(host, path), str(rule)) for rule in rules_by_priority
        ]
        rule_verdicts = [
            when(col("rule") == str(rule), rule.verdict) for rule in rules_by_priority
        ]
        model_verdict = when(col(_SCORE_COLUMN) > threshold, "block").otherwise("allow")
        return (
            with_host_and_path(pages)
            .withColumn("rule", coalesce(*rule_names, null_string))
            .withColumn(_SCORE_COLUMN, lexical_features(self.suffixes))
            .withColumn(_SCORE_COLUMN, self.trees.probability())
            .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
        )


def train_url_model(
    labelled_urls: DataFrame,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
    max_suffixes: int = 2_000,
) -> UrlModel:
    """Fit a model on all ``url`` and ``blocked`` rows, using the top ``max_suffixes`` host suffixes.

    Unlabelled rows are dropped, and duplicate rows each count. If there are no labelled rows, the
    model blocks nothing.
    """
    blocked = col("blocked").cast("boolean").cast("int")
    urls = labelled_urls.select("url", blocked.alias("blocked")).filter(
        "blocked IS NOT NULL"
    )
    aggregations = count("*").alias("rows"), F.sum("blocked").alias("positives")
    parsed = with_host_and_path(urls)
    suffix_counts = parsed.groupBy(_host_suffix().alias("suffix")).agg(*aggregations)
    top_suffixes = suffix_counts.orderBy(desc("rows"), "suffix").take(max_suffixes)
    suffix_stats = SuffixStatistics(
        {name: (rows, positives) for name, rows, positives in top_suffixes}
    )
    with working_tables(labelled_urls.sparkSession, "url-model") as materialize_temp:
        features_df = parsed.select(
            lexical_features(suffix_stats).alias(_SCORE_COLUMN), "blocked"
        )
        training_df = materialize_temp(
            features_df.groupBy(_SCORE_COLUMN).agg(*aggregations)
        )
        feature_cols = [
            f"{_SCORE_COLUMN}.{name}"
            for name in training_df.schema[_SCORE_COLUMN].dataType.names
        ]
        return UrlModel(
            suffix_stats,
            fit_boosted_trees(training_df, feature_cols, trees, depth, learning_rate),
        )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse ``url`` and add its ``host`` (ASCII-lowercased) and ``path`` (without the query)."""
    host, path = (
        regexp_extract(_url_or_empty(), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def lexical_features(suffix_stats: SuffixStatistics) -> Column:
    """Build a struct of ``url``, ``host`` and ``path`` features, binned with ``bin_feature``.

    Ratios are percentages, and entropies are in units of 1/20 bit per character.
    """
    url = _url_or_empty()
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": _count(host, r"[^.]+"),
        "host_hyphens": _count(host, "-"),
        "path_depth": _count(path, "[^/]+"),
        "extension_length": F.length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
        "digit_ratio": try_divide(100 * _count(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": try_divide(100 * _count(host, "[0-9]"), F.length(host)),
        "entropy": 20 * let(url, _entropy),
        "host_entropy": 20 * let(host, _entropy),
        "parameters": _count(query, "[^&]+"),
        "query_length": F.length(query),
        "suffix_length": F.length(_host_suffix()),
        **suffix_stats.features(_host_suffix()),
    }
    return struct(*(bin_feature(value).alias(name) for name, value in features.items()))


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _host_suffix() -> Column:
    """Return the host's last DNS label without the port, or an empty string if it is invalid."""
    return regexp_extract("host", r"\.([a-z0-9-]{1,63})(:[0-9]*)?$", 1)


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _entropy(text: Column) -> Column:
    length = F.length(text)
    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        distinct_chars, lambda char: 1 - F.length(replace(text, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
