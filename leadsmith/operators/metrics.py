"""Binary classification metrics over rows with a 0/1 ``label`` and a score, optionally grouped by keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsmith.functions.labels import predicted, score_band
from leadsmith.functions.sql import aggregate, assign, ident, quote_identifiers
from leadsmith.functions.tails import chi_square_tail
from leadsmith.functions.values import safe_divide
from leadsmith.operators.counts import unpivot_columns
from leadsmith.operators.joins import join_lookup
from leadsmith.operators.ordering import running_totals
from leadsmith.runtime import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATES = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*RATES, "roc_auc")

_CONCORDANT_PAIRS = "sum(positive * (negative_so_far - negative / 2))"
_AUC = (
    f"try_divide({_CONCORDANT_PAIRS}, double(sum(positive)) * sum(negative)) AS roc_auc"
)


def _count_labels_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    return aggregate(
        df.selectExpr(*quote_identifiers(keys), f"{score_col} AS score", "label"),
        [*keys, "score"],
        "sum(label) AS positive",
        "sum(1 - label) AS negative",
    )


def _cumulative_label_counts(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    return running_totals(
        _count_labels_by_score(df, keys, score_col),
        keys,
        "score",
        {"positive": "positive", "negative": "negative"},
    )


def _confusion_count_exprs(score_col: str, positive: str, negative: str) -> list[str]:
    pred = predicted(score_col)
    products = (
        f"{pred} * {positive}",
        f"{pred} * {negative}",
        f"(1 - {pred}) * {positive}",
        f"(1 - {pred}) * {negative}",
    )
    return [
        f"coalesce(sum({product}), 0) AS {column}"
        for column, product in zip(CONFUSION_COLUMNS, products)
    ]


def confusion_counts(
    df: DataFrame, keys: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute confusion matrix counts, treating a score above 0.5 as a predicted conversion."""
    return aggregate(
        df, keys, *_confusion_count_exprs(score_col, "label", "(1 - label)")
    )


def binary_metrics(
    df: DataFrame, keys: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC (null for a single class).

    The AUC is the fraction of concordant positive-negative pairs, with ties counting as half. It is
    computed from running totals over the distinct scores, without generating the pairs.
    """
    summary_df = aggregate(
        _cumulative_label_counts(df, keys, score_col),
        keys,
        *_confusion_count_exprs("score", "positive", "negative"),
        _AUC,
    )
    return assign(summary_df, RATES).select(*keys, *CONFUSION_COLUMNS, *METRICS)


def metrics_by_segment(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ROC AUC and calibration for each level of each column, treating null as its own level.

    ``surprise`` is the z-score of a segment's observed conversions against those expected from its scores.
    """
    unpivoted_df = unpivot_columns(
        df,
        {c: f"string({ident(c)})" for c in columns},
        "level",
        [*keys, "label", score_col],
    )
    segment_keys = [*keys, "column_name", "level"]
    return aggregate(
        assign(
            _cumulative_label_counts(unpivoted_df, segment_keys, score_col),
            {"n": "positive + negative"},
        ),
        segment_keys,
        "sum(n) AS case_count",
        "sum(n * score) / sum(n) AS mean_score",
        "sum(positive) / sum(n) AS conversion_rate",
        "try_divide(sum(positive - n * score), sqrt(sum(n * score * (1 - score)))) AS surprise",
        _AUC,
    )


def _with_placement(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``<score_col>_placement``: the fraction of opposite-class rows that each row is ranked correctly against."""
    placements_df = _cumulative_label_counts(df, [], score_col).selectExpr(
        f"score AS {score_col}",
        "try_divide(negative_so_far - negative / 2, negative_total) AS _below",
        "1 - try_divide(positive_so_far - positive / 2, positive_total) AS _above",
    )
    joined_df = assign(
        join_lookup(df, placements_df, [score_col]),
        {f"{score_col}_placement": "IF(label = 1, _below, _above)"},
    )
    return joined_df.drop("_below", "_above")


def compare_aucs(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two scores' ROC AUCs with the paired DeLong test (DeLong, DeLong and Clarke-Pearson, 1988).

    AUC is the mean placement value of the positive rows, so the standard error of the gain is derived from
    the placement differences. The p-value is two-sided, and null if either class has fewer than two rows.
    """
    placements_df = df.select("label", old_col, new_col)
    for score_col in (old_col, new_col):
        placements_df = _with_placement(materialize(placements_df), score_col)
    diff_expr = f"{new_col}_placement - {old_col}_placement"
    variances = (
        f"try_divide(var_samp({diff_expr}) FILTER (WHERE label = {k}), count_if(label = {k}))"
        for k in (0, 1)
    )
    summary_df = aggregate(
        placements_df,
        [],
        "count(1) AS case_count",
        "count_if(label = 1) AS positive_count",
        *(
            f"avg({score_col}_placement) FILTER (WHERE label = 1) AS {score_col}_auc"
            for score_col in (old_col, new_col)
        ),
        f"avg({diff_expr}) FILTER (WHERE label = 1) AS auc_gain",
        f"sqrt({' + '.join(variances)}) AS standard_error",
    )
    p_value = f"""CASE
        WHEN standard_error > 0 THEN {chi_square_tail("pow(try_divide(auc_gain, standard_error), 2)", "1")}
        WHEN standard_error = 0 THEN double(auc_gain = 0)
    END"""
    return assign(summary_df, {"p_value": p_value})


def mean_over_folds(fold_metrics_df: DataFrame) -> DataFrame:
    """Sum the confusion counts and average the metrics across folds."""
    return aggregate(
        fold_metrics_df,
        [],
        *(f"sum({c}) AS {c}" for c in CONFUSION_COLUMNS),
        *(f"avg({m}) AS {m}" for m in METRICS),
    )


def classification_report(
    confusion_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a report from confusion counts, with one row per class plus macro and support-weighted averages."""

    def class_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide(tp, f"{tp} + {fp}"),
            safe_divide(tp, f"{tp} + {fn}"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    neg_metrics = class_metric_exprs("tn", "fn", "fp")
    pos_metrics = class_metric_exprs("tp", "fp", "fn")
    macro = [f"({a} + {b}) / 2" for a, b in zip(neg_metrics, pos_metrics)]
    weighted = [
        safe_divide(f"{a} * (tn + fp) + {b} * (tp + fn)", "tp + fp + fn + tn")
        for a, b in zip(neg_metrics, pos_metrics)
    ]
    rows = [
        ["'0'", "tn + fp", "tn", "fp", *neg_metrics],
        ["'1'", "tp + fn", "fn", "tp", *pos_metrics],
        ["'macro'", "tp + fp + fn + tn", "tn + fn", "fp + tp", *macro],
        ["'weighted'", "tp + fp + fn + tn", "tn + fn", "fp + tp", *weighted],
    ]
    stack_args = ", ".join(expr for row in rows for expr in row)
    return confusion_df.selectExpr(
        *keys,
        f"stack(4, {stack_args}) AS (class_name, support, predicted_0, predicted_1, precision, recall, f1)",
    )


def hot_lead_threshold(
    df: DataFrame, keys: Sequence[str], score_col: str, target_percent: int = 80
) -> DataFrame:
    """Find the lowest score threshold that meets the target conversion rate, and summarise the rows at or above it."""
    thresholds_df = assign(
        _cumulative_label_counts(df, keys, score_col),
        {
            "sold": "positive_total - positive_so_far + positive",
            "unsold": "negative_total - negative_so_far + negative",
        },
    )
    target_filter = f"FILTER (WHERE 100 * sold >= {target_percent} * (sold + unsold))"
    summary_df = aggregate(
        thresholds_df,
        keys,
        "sum(positive + negative) AS case_count",
        "sum(positive) AS positives",
        f"min(score) {target_filter} AS threshold",
        f"coalesce(max(sold + unsold) {target_filter}, 0) AS hot_count",
        f"coalesce(max(sold) {target_filter}, 0) AS hot_converted",
    )
    return summary_df.selectExpr(
        *keys,
        "case_count",
        "positives / case_count AS base_rate",
        "threshold",
        "hot_count",
        "hot_converted",
        "try_divide(hot_converted, hot_count) AS hot_rate",
        "IF(threshold IS NULL, NULL, try_divide(hot_converted, positives)) AS recall",
    )


def lift_by_score_band(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Compute the mean score, observed conversion rate and lift over the base rate for each score band.

    ``called_share`` and ``captured_share`` are the cumulative shares of all rows and of all conversions,
    from the highest band down to the current one.
    """
    bands_df = aggregate(
        assign(df, {"band": score_band(score_col)}),
        [*keys, "band"],
        "count(1) AS case_count",
        "sum(label) AS converted_count",
        f"avg({score_col}) AS mean_score",
        "avg(label) AS conversion_rate",
    )
    partition_by = f"PARTITION BY {', '.join(quote_identifiers(keys))}" if keys else ""
    total_rows, total_conversions = (
        f"sum({column}) OVER ({partition_by})"
        for column in ("case_count", "converted_count")
    )
    metric_exprs = {
        "lift": f"try_divide(conversion_rate * {total_rows}, {total_conversions})",
        "called_share": f"sum(case_count) OVER ({partition_by} ORDER BY band DESC) / {total_rows}",
        "captured_share": f"try_divide(sum(converted_count) OVER ({partition_by} ORDER BY band DESC), {total_conversions})",
    }
    return assign(bands_df, metric_exprs)
