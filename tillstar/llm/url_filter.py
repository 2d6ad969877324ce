"""URL filtering with explicit allow/block rules, falling back to a trained classifier when no rule matches."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from tillstar.llm.documents import unwrap_rows, wrap_rows
from tillstar.paths import StoragePath
from tillstar.workspace import materialize, new_scratch_path, drop_materialized

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the hashed character n-grams of a URL's host and path.

    If the training data has fewer than two classes, ``model`` is None and every URL scores ``blocked_share``.
    """

    model: LogisticRegressionModel | None
    blocked_share: float

    @classmethod
    def train(
        cls, labelled: DataFrame, max_examples: int = 100_000, reg_param: float = 1e-3
    ) -> "UrlClassifier":
        """Fit on ``url`` and boolean ``blocked`` columns, with L2 regularisation strength ``reg_param``.

        Rows with nulls are dropped and the rest are deduplicated. Larger inputs are downsampled to the
        ``max_examples`` rows with the smallest URL hashes. Class weights are balanced, so both classes
        have the same total weight regardless of frequency.
        """
        distinct = (
            labelled.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        examples = materialize(
            distinct.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
        )
        blocked_share = examples.agg(avg("label")).first()[0] or 0.0
        model = None
        if 0 < blocked_share < 1:
            class_weight = 0.5 / when(col("label") == 1, blocked_share).otherwise(
                1 - blocked_share
            )
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=reg_param,
                standardization=False,
                maxIter=40,
            )
            weighted = examples.select(
                *_host_and_path(), "label", class_weight.alias("weight")
            )
            model = _strip_training_summary(
                estimator.fit(_with_features(weighted)), labelled.sparkSession
            )
        drop_materialized(examples)
        return cls(model, blocked_share)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1. Requires ``host`` and ``path`` columns."""
        if self.model is None:
            return urls.withColumn("block_score", lit(self.blocked_share))
        scored = self.model.transform(_with_features(urls))
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url`` in ``pages``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps a host and path prefix such as ``example.org/docs/`` to ``allow`` or ``block``. A rule
    matches URLs on that host or any subdomain whose path starts with the prefix. The longest matching
    rule applies, with ``block`` taking precedence on ties. A URL that matches no rule is blocked if its
    score exceeds ``threshold``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path extends from there to the next ``?`` or ``#``. A null URL or one without ``://``
    is scored with an empty host and path. Rows are classified independently, regardless of length or
    duplicates, and empty input returns no rows. Other columns pass through unless their names collide
    with the added columns.
    """
    rules = rules or {}
    if invalid_rules := [
        rule
        for rule, verdict in rules.items()
        if "/" not in rule or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"A rule maps host/path to {ALLOW} or {BLOCK}, unlike {', '.join(invalid_rules)}."
        )
    scored = classifier.score(wrap_rows(pages, *_host_and_path())).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(isnull("rule"), col("block_score") > threshold).otherwise(
        col("rule").isin(block_rules)
    )
    scored = scored.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    return unwrap_rows(
        scored,
        **{
            name: col(name)
            for name in ("host", "path", "rule", "verdict", "block_score")
        },
    )


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload a model to drop its training summary, whose SparkSession cannot always be serialised to tasks."""
    path = new_scratch_path(spark, "url-model")
    model.save(path)
    reloaded = LogisticRegressionModel.load(path)
    StoragePath(spark, path).discard()
    return reloaded


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(f"/{path}")

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    return reduce(
        lambda acc, rule: acc.when(matches(rule), rule),
        rules_by_priority,
        when(lit(False), ""),
    )


def _with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-gram ``features``. Host and path get boundary markers, and each n-gram is tagged with its part."""

    def extract_ngrams(url_part: str, length: int) -> Column:
        padded = concat(lit("^"), url_part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: concat(lit(url_part[0]), ngram))

    all_ngrams = concat(
        *[
            extract_ngrams(part, length)
            for part in ("host", "path")
            for length in NGRAM_LENGTHS
        ]
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(urls.withColumn("grams", all_ngrams))
