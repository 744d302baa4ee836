"""Rule-based URL filtering that falls back to two character language models when no rule matches.

One variable-order Markov model is trained on URLs the rules allow, and another on those they block.
Unmatched URLs are classified by per-character log-likelihood ratio, calibrated on held-out URLs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.storage.scratch import TempWorkspace, materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDER = 4
MIN_CONTEXT_COUNT = 3
UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5
_START, _END = "\x02", "\x03"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from (verdict, host, path) tuples."""
    rows = (dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules)
    return create_literal_df(spark, rows, "verdict: string, host: string, path: string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, order: int = NGRAM_ORDER
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `allow_chance` per page.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to `?` or `#`. Both are empty if `url` is null or has no `://`. A rule
    (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix.
    The longest match takes precedence, and block wins ties. An unmatched URL is allowed if its
    `allow_chance` is at least 0.5. If no rule matches any URL, all URLs are allowed.

    URLs are deduplicated before training. The output has one row per input row, so empty input
    gives empty output. Extra input columns are ignored.
    """
    page_urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    with TempWorkspace() as workspace:
        rule_matches = _match_rules(
            page_urls.select("url"), workspace.store("rules", rules)
        )
        urls = workspace.store(
            "urls", rule_matches.withColumn("url_id", monotonically_increasing_id())
        )
        is_held_out = (pmod(xxhash64("url"), _NUM_FOLDS) == 0).alias("held_out")
        ngrams = urls.select(
            "url_id", "verdict", is_held_out, explode(_char_ngrams(order)).alias("gram")
        )

        ngram_counts = ngrams.groupBy("gram").agg(
            *(
                count_if(condition).alias(model)
                for model, condition in _training_set_filters().items()
            )
        )
        log_ratios = workspace.store(
            "ratios",
            _compute_log_ratios(workspace.store("counts", ngram_counts), order),
        )
        scores = (
            join_dimension(ngrams, broadcast_if_small(log_ratios), ["gram"], "inner")
            .groupBy("url_id")
            .agg(
                avg("log_ratio").alias("log_ratio"),
                avg("trial_ratio").alias("trial_ratio"),
            )
        )
        scored_urls = materialize(urls.join(scores, "url_id"))

    slope, intercept = _fit_calibration(scored_urls.filter(is_held_out))
    log_odds = slope * col("log_ratio") + intercept
    return join_dimension(page_urls, scored_urls, ["url"], "inner").select(
        "page_id",
        _extract_host().alias("host"),
        _path().alias("path"),
        "rule",
        coalesce("verdict", when(log_odds >= 0, ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        "log_ratio",
        (1 / (1 + exp(-log_odds))).alias("allow_chance"),
    )


def _extract_host() -> Column:
    return translate(
        regexp_extract("url", _HOST_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def _path() -> Column:
    return regexp_extract("url", _HOST_PATH_PATTERN, 2)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its best matching `rule` and `verdict`, or nulls if unmatched."""
    max_host_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -n - 1) for n in range(max_host_labels))
    )
    rules = rules.select(
        col("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    parsed_urls = urls.withColumns({"host": _extract_host(), "path": _path()})
    parsed_urls = parsed_urls.withColumn("domain", explode(host_suffixes))
    candidates = join_dimension(parsed_urls, broadcast_if_small(rules), ["domain"])
    rule = concat("domain", "prefix").alias("rule")
    rule_match = when(
        startswith("path", "prefix"), struct(F.length(rule), "verdict", rule)
    )
    best_matches = candidates.groupBy("url").agg(F.max(rule_match).alias("best"))
    return best_matches.select("url", "best.rule", "best.verdict")


def _char_ngrams(order: int) -> Column:
    """Return the character n-grams of length `order` + 1 in `url`, padded with start and end markers."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _training_set_filters() -> dict[str, Column]:
    """Return each model's training set filter. Trial models exclude URLs held out for calibration."""
    filters = {verdict: col("verdict") == verdict for verdict in (ALLOW, BLOCK)}
    return filters | {
        f"trial_{name}": condition & ~col("held_out")
        for name, condition in filters.items()
    }


def _compute_log_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow vs. block log-likelihood ratio of the last character of each `gram`.

    Witten-Bell smoothing interpolates each context's estimate with that of the next shorter one.
    Contexts seen fewer than `MIN_CONTEXT_COUNT` times are skipped, making the model variable-order.
    """
    models = list(_training_set_filters())
    suffixes = array(
        *(substring("gram", -length - 1, length + 1) for length in range(order + 1))
    )
    ngram_suffixes = ngram_counts.select(
        "*", posexplode(suffixes).alias("order", "event")
    )
    event_counts = ngram_suffixes.groupBy("event").agg(
        *(F.sum(model).alias(model) for model in models)
    )
    event_counts = event_counts.withColumn(
        "context", left("event", F.length("event") - 1)
    )
    context_counts = event_counts.groupBy("context").agg(
        *(F.sum(model).alias(f"{model}_total") for model in models),
        *(count_if(col(model) > 0).alias(f"{model}_kinds") for model in models),
    )
    event_stats = join_dimension(
        event_counts, context_counts, ["context"], "inner"
    ).drop("context")
    backoff_chains = (
        join_dimension(
            ngram_suffixes.select("gram", "order", "event"),
            event_stats,
            ["event"],
            "inner",
        )
        .groupBy("gram")
        .agg(
            sort_array(collect_list(struct("order", *event_stats.columns[1:]))).alias(
                "levels"
            )
        )
    )

    def log_probability(model: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{model}_total"]
            distinct_chars = stats[f"{model}_kinds"]
            smoothed_prob = (stats[model] + distinct_chars * lower_order_prob) / (
                total + distinct_chars
            )
            return when(total >= MIN_CONTEXT_COUNT, smoothed_prob).otherwise(
                lower_order_prob
            )

        return log(aggregate("levels", lit(UNSEEN_CHAR_PROBABILITY), interpolate))

    return backoff_chains.select(
        "gram",
        (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio"),
        (log_probability(f"trial_{ALLOW}") - log_probability(f"trial_{BLOCK}")).alias(
            "trial_ratio"
        ),
    )


def _fit_calibration(held_out_urls: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map a log ratio to the log odds of being allowed.

    Uses linear discriminant analysis on the held-out URLs: one Gaussian per verdict, with pooled
    variance. Falls back to the identity if there are too few URLs or the classes aren't separated.
    """
    ratio = col("trial_ratio")
    class_stats = held_out_urls.groupBy("verdict").agg(
        count("*"), avg(ratio), var_pop(ratio)
    )
    stats_by_verdict = {verdict: stats for verdict, *stats in class_stats.collect()}
    allow_count, allow_mean, allow_variance = stats_by_verdict.get(ALLOW, (0, 0, 0))
    block_count, block_mean, block_variance = stats_by_verdict.get(BLOCK, (0, 0, 0))
    sum_of_squares = allow_count * allow_variance + block_count * block_variance
    if (
        min(allow_count, block_count) < 2
        or allow_mean <= block_mean
        or sum_of_squares == 0
    ):
        return 1.0, 0.0
    slope = (allow_mean - block_mean) * (allow_count + block_count - 2) / sum_of_squares
    return (
        slope,
        math.log(allow_count / block_count) - slope * (allow_mean + block_mean) / 2,
    )
