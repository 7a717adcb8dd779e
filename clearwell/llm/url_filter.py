"""URL filtering with explicit rules, falling back to gradient-boosted trees when no rule matches.

The model uses only the URL string, so nothing has to be fetched. Its features are lexical (length,
depth, digit ratio, entropy, parameters), plus the block rate of labelled URLs with the same suffixes.

During training, suffix statistics are computed out of fold to prevent target leakage. Half of the
URLs use folds split by URL, so the model learns how far to rely on a known domain's statistics.
The rest use folds grouped by domain, so it learns to score unseen domains from lexical features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.literals import look_up, quoted
from clearwell.functions.text import ascii_lower, fold_case
from clearwell.llm.frames import pack_rows, text_or_empty, unpack_rows
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

ALLOW, BLOCK = "allow", "block"

# Pseudo-count that smooths each suffix's block rate towards a prior of 0.5.
_SUFFIX_PRIOR_WEIGHT = 20
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host`` and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return fold_case(self.host) + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        in_domain = F.concat(F.lit("."), host).endswith(f".{fold_case(self.host)}")
        return in_domain & path.startswith(self.path)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The last two are null if no rule matches. For rules with the same name, block takes precedence.
    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and is ASCII-lowercased.
    A URL that is null or has no ``://`` has an empty host and path.
    """
    url = text_or_empty(url_column)
    by_precedence = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    )
    matches = [
        F.when(rule.fits(F.col("host"), F.col("path")), rule.name)
        for rule in by_precedence
    ]
    verdicts = {rule.name: rule.verdict for rule in reversed(by_precedence)}
    with_rule = pack_rows(pages, host=_extract_host(url), path=_path(url)).withColumn(
        "rule", F.coalesce(*matches, F.lit(None).cast("string"))
    )
    output_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    return unpack_rows(
        with_rule,
        **output_columns,
        verdict=look_up(verdicts, F.col("rule")).cast("string"),
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model and the suffix statistics it uses as features.

    ``trees`` is None if the labels had fewer than two classes; all URLs then score ``block_rate``.
    """

    block_rate: float
    suffixes: Mapping[str, Lookup]
    trees: GBTClassificationModel | None = None

    def score(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``block_score``, from 0 to 1. A null URL is scored as an empty string."""
        packed = pack_rows(pages, url=text_or_empty(url_column))
        if self.trees is None:
            return unpack_rows(packed, block_score=F.lit(self.block_rate))
        predictions = self.trees.transform(self.with_features(packed))
        return unpack_rows(
            predictions, block_score=vector_to_array(F.col("probability"))[1]
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        *,
        threshold: float = 0.5,
        url_column: str = "url",
    ) -> DataFrame:
        """Assign a verdict to every row by combining :func:`apply_rules` and :meth:`score`.

        If no rule matches, a URL scoring at least ``threshold`` is blocked. URLs are never
        truncated, duplicate rows get the same verdict, and empty input returns no rows. Other
        columns are preserved unless their names collide with an output column.
        """
        scored = apply_rules(self.score(pages, url_column), rules, url_column)
        model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(
            ALLOW
        )
        return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector derived from the ``url`` column, which must be non-null."""
        joined = df.withColumns(_extract_suffixes(F.col("url")))
        for suffix_stats in self.suffixes.values():
            joined = suffix_stats.join(joined, "left")
        return joined.select(*df.columns, _feature_vector())


def train_url_classifier(
    labelled: DataFrame,
    *,
    trees: int = 12,
    depth: int = 4,
    sample_urls: int = 20_000,
    url_column: str = "url",
    verdict_column: str = "verdict",
) -> UrlClassifier:
    """Train a classifier on the rows whose verdict is ``allow`` or ``block``; others are ignored.

    Rows are deduplicated by URL and verdict. The suffix statistics cover all labelled URLs, and
    the trees are fitted on a reproducible random sample of at most ``sample_urls``.
    """
    verdict = F.col(quoted(verdict_column))
    examples = stored(
        labelled.filter(verdict.isin(ALLOW, BLOCK))
        .select(
            text_or_empty(url_column).alias("url"),
            (verdict == BLOCK).cast("int").alias("label"),
        )
        .distinct()
    )
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlClassifier(block_rate, {})

    suffix_stats = {
        name: Lookup(
            examples.groupBy(suffix.alias(name)).agg(*_suffix_aggregates(name)), [name]
        )
        for name, suffix in _extract_suffixes(F.col("url")).items()
    }
    estimator = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    model = estimator.fit(stored(training_rows(examples, sample_urls)))
    return UrlClassifier(block_rate, suffix_stats, model)


def training_rows(examples: DataFrame, sample_urls: int) -> DataFrame:
    """Sample at most ``sample_urls`` of the ``examples`` (url, label) and add ``features``.

    A row's suffix statistics use all examples outside its fold, which prevents target leakage.
    """
    suffixes = _extract_suffixes(F.col("url"))
    url_fold, domain_fold = (
        F.pmod(F.xxhash64(name), _NUM_FOLDS) for name in ("url", "domain")
    )
    with_folds = examples.withColumns(suffixes).withColumn(
        "folds", F.array(url_fold, domain_fold + _NUM_FOLDS)
    )
    selected = with_folds.orderBy(F.xxhash64("url"), "url", "label").limit(sample_urls)
    sample = joined = stored(
        selected.withColumn("fold", F.col("folds")[F.pmod(F.hash("url"), 2)])
    )
    # Both broadcast tables have at most one row per sampled URL.
    for name in suffixes:
        sample_keys = F.broadcast(sample.select(name, "fold").distinct())
        out_of_fold = with_folds.join(sample_keys, name).filter(
            "NOT array_contains(folds, fold)"
        )
        suffix_stats = out_of_fold.groupBy(name, "fold").agg(*_suffix_aggregates(name))
        joined = joined.join(F.broadcast(suffix_stats), [name, "fold"], "left")
    return joined.select("url", "label", _feature_vector())


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical features of a non-null URL, keyed by name."""
    host, path = _extract_host(url), _path(url)
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_labels": F.regexp_count(host, F.lit(r"[^.]++")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "depth": F.regexp_count(path, F.lit("[^/]++")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]++")),
        "query_length": F.length(query),
    }


def _suffix_aggregates(suffix: str) -> tuple[Column, Column]:
    return F.count("*").alias(f"{suffix}_urls"), F.sum("label").alias(
        f"{suffix}_blocked"
    )


def _feature_vector() -> Column:
    """Assemble the feature vector from a row's ``url``, suffixes and suffix statistics."""
    features = list(lexical_features(F.col("url")).values())
    for name in _extract_suffixes(F.col("url")):
        url_count = F.zeroifnull(f"{name}_urls")
        blocked_count = F.zeroifnull(f"{name}_blocked")
        smoothed_rate = (blocked_count + _SUFFIX_PRIOR_WEIGHT / 2) / (
            url_count + _SUFFIX_PRIOR_WEIGHT
        )
        features += [F.length(name), F.log1p(url_count), smoothed_rate]
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*+)", 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*+([^?#]*+)", 1)


def _extract_suffixes(url: Column) -> dict[str, Column]:
    file_name = F.substring_index(_path(url), "/", -1)
    extension = F.when(file_name.contains("."), F.substring_index(file_name, ".", -1))
    return {
        "top_domain": F.substring_index(_extract_host(url), ".", -1),
        "domain": F.substring_index(_extract_host(url), ".", -2),
        "extension": ascii_lower(extension.otherwise("")),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters of ``text``, in bits."""

    def compute_entropy(value: Column) -> Column:
        probabilities = F.transform(
            F.array_distinct(F.split(value, "")),
            lambda character: 1
            - F.length(F.replace(value, character)) / F.length(value),
        )
        entropy = F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )
        return F.when(value != "", entropy).otherwise(0.0)

    # Bind the text to a lambda variable so it is evaluated once, rather than once per character.
    return F.transform(F.array(text), compute_entropy)[0]
