"""URL filter: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from lotcast.llm.corpus import lower_ascii, with_struct_fields
from lotcast.operators.columns import with_columns_evaluated_once
from lotcast.session import generate_run_dir, staged

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 17

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


class UrlRule(NamedTuple):
    """An allow or block rule matching a host and all its subdomains, limited to the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def fit_url_model(
    labels: DataFrame, max_examples: int = 100_000, l2_penalty: float = 0.001
) -> LogisticRegressionModel | None:
    """Fit a classifier on at most ``max_examples`` rows of ``url`` and boolean ``blocked``, sampled by URL hash.

    Rows with a null in either column are ignored. URLs are deduplicated and labelled blocked if any duplicate is.
    Returns ``None`` unless both classes are present.
    """
    distinct = (
        labels.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(expr("double(max(blocked)) AS label"))
    )
    examples = staged(distinct.orderBy(xxhash64("url")).limit(max_examples))
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    estimator = LogisticRegression(
        regParam=l2_penalty, standardization=False, maxIter=30, tol=1e-4
    )
    # Save and reload the model to drop its training summary. The summary references the session, which cannot be
    # serialized to tasks once it has observed any metrics.
    path = generate_run_dir(labels.sparkSession)
    estimator.fit(_with_features(_with_host_and_path(examples))).save(path)
    return LogisticRegressionModel.read().session(labels.sparkSession).load(path)


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` to rows with a ``url``.

    The longest matching rule takes precedence, with ties broken by longer host, then block over allow. If no rule
    matches, the URL is blocked when its probability exceeds ``threshold``. The probability is 0 if there is no model.
    A null URL, or one without ``://``, has an empty host and path. Rows, including duplicates, are classified
    independently without a shuffle, and URLs are never truncated. Existing columns with the five output names are
    overwritten. Empty input returns no rows.
    """
    parsed = _with_host_and_path(
        pages.drop(*_OUTPUT_COLUMNS).select("url", struct("*").alias("row"))
    )
    if model is None:
        scored = parsed.withColumn("block_probability", lit(0.0))
    else:
        scored = model.transform(_with_features(parsed))
        scored = scored.withColumn(
            "block_probability", vector_to_array(col("probability"))[1]
        )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    with_rules = with_struct_fields(
        scored, _match_longest_rule(rules), "rule", "verdict"
    )
    return with_rules.withColumn("verdict", coalesce("verdict", model_verdict)).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": lower_ascii(host), "path": path})


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed n-gram ``features``, namespaced by URL part. Each run of punctuation is normalized to a single dot."""
    char_arrays = {
        f"{part}_letters": expr(
            f"split(regexp_replace(lower('.' || {part} || '.'), r'\\p{{Punct}}+', '.'), '')"
        )
        for part in ("host", "path")
    }
    ngrams = [
        expr(f"""transform(sequence(1, greatest(size({part}) - {size - 1}, 1)),
                          at -> hash('{part}', slice({part}, at, {size})))""")
        for part in char_arrays
        for size in NGRAM_SIZES
    ]
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        with_columns_evaluated_once(df, char_arrays).withColumn(
            "grams", concat(*ngrams)
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host = lower_ascii(lit(f".{rule.host}"))
        is_match = concat(lit("."), "host").endswith(host) & col("path").startswith(
            rule.path
        )
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, ranked),
        lit(None).cast("STRUCT<rule: STRING, verdict: STRING>"),
    )
