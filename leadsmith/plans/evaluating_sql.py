"""DuckDB SQL for the expected results of the evaluation queries."""

from __future__ import annotations

from leadsmith.plans.shared_sql import LABEL, render_per_column, levels
from leadsmith.schema import NOMINAL_COLUMNS

CASES_CTE = f"""cases AS MATERIALIZED (
    SELECT *, (score > 0.5)::INT AS prediction
    FROM past_scores JOIN (SELECT lead_number, max({LABEL}) AS label FROM leads GROUP BY ALL) USING (lead_number)
    WHERE score BETWEEN 0 AND 1)"""

CONFUSION_AGGREGATES = """count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    avg((label = prediction)::INT) AS accuracy, coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

METRICS_BY_VERSION = f"""WITH {CASES_CTE}
    SELECT * FROM (SELECT model_version, {CONFUSION_AGGREGATES} FROM cases GROUP BY model_version) LEFT JOIN (
        SELECT model_version, avg((sign(sold.score - unsold.score) + 1) / 2) AS roc_auc
        FROM cases sold JOIN cases unsold USING (model_version) WHERE sold.label = 1 AND unsold.label = 0 GROUP BY ALL
    ) USING (model_version)"""

CLASSIFICATION_REPORT = f"""WITH {CASES_CTE},
    classes AS (
        SELECT model_version, class::VARCHAR AS class_name, count(*) FILTER (label = class) AS support,
            count(*) FILTER (label = class AND prediction = 0) AS predicted_0,
            count(*) FILTER (label = class AND prediction = 1) AS predicted_1,
            coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS p,
            coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
            coalesce(2 * p * recall / nullif(p + recall, 0), 0) AS f1
        FROM (SELECT *, unnest([0, 1]) AS class FROM cases) GROUP BY model_version, class)
    SELECT * RENAME (p AS "precision") FROM classes
    UNION ALL
    SELECT model_version, mean, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
        sum(p * weight) / sum(weight), sum(recall * weight) / sum(weight), sum(f1 * weight) / sum(weight)
    FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes) GROUP BY ALL"""

HOT_LEAD_THRESHOLDS = f"""WITH {CASES_CTE},
    cuts AS (
        SELECT model_version, score, count(*) OVER above AS hot, sum(label) OVER above AS sold
        FROM cases WINDOW above AS (PARTITION BY model_version ORDER BY score DESC)),
    widest AS (
        SELECT model_version, min(score) AS threshold, arg_min(hot, score) AS hot, arg_min(sold, score) AS sold
        FROM cuts WHERE 5 * sold >= 4 * hot GROUP BY ALL)
    SELECT model_version, count(*) AS case_count, avg(label) AS base_rate, threshold, coalesce(hot, 0) AS hot_count,
        coalesce(sold, 0)::BIGINT AS hot_converted, sold / hot AS hot_rate, sold / sum(label) AS recall
    FROM cases LEFT JOIN widest USING (model_version) GROUP BY model_version, threshold, hot, sold"""

LIFT_BY_SCORE_BAND = f"""WITH {CASES_CTE},
    banded AS (SELECT *, least(9, floor(score * 10))::INT AS own_band FROM cases),
    bands AS (SELECT DISTINCT model_version, own_band AS band FROM banded)
    SELECT model_version, band, count(*) FILTER (own_band = band) AS case_count,
        count(*) FILTER (own_band = band AND label = 1) AS converted_count,
        avg(score) FILTER (own_band = band) AS mean_score, converted_count / case_count AS conversion_rate,
        conversion_rate / nullif(avg(label), 0) AS lift, avg((own_band >= band)::INT) AS called_share,
        avg((own_band >= band)::INT) FILTER (label = 1) AS captured_share
    FROM bands JOIN banded USING (model_version) GROUP BY model_version, band"""

METRICS_BY_SEGMENT = f"""WITH {CASES_CTE},
    latest AS (
        SELECT * FROM cases JOIN (SELECT lead_number, {render_per_column("max(@) AS @", NOMINAL_COLUMNS)} FROM leads GROUP BY ALL)
            USING (lead_number)
        QUALIFY row_number() OVER (PARTITION BY model_version, lead_number ORDER BY scored_at DESC, score DESC) = 1),
    ranked AS (
        SELECT *, (rank() OVER own + count(*) OVER own) / 2 AS midrank
        FROM ({levels("latest", NOMINAL_COLUMNS, "model_version, label, score,")})
        WINDOW own AS (PARTITION BY model_version, column_name, level ORDER BY score))
    SELECT model_version, column_name, level, count(*) AS case_count, avg(score) AS mean_score,
        avg(label) AS conversion_rate, sum(label - score) / nullif(sqrt(sum(score * (1 - score))), 0) AS surprise,
        (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
    FROM ranked GROUP BY ALL"""

OUTCOME_DELAYS = """WITH firsts AS (
        SELECT min(received_at)::DATE AS received, min(recorded_at)::DATE AS recorded
        FROM new_leads LEFT JOIN lead_outcomes USING (lead_number) WHERE lead_number IS NOT NULL GROUP BY lead_number),
    waits AS (
        SELECT recorded,
            greatest(coalesce(recorded, (SELECT max(greatest(received, recorded)) FROM firsts)) - received, 0) AS waited
        FROM firsts),
    counted AS (
        SELECT days, count(*) AS waiting_count, count(recorded) FILTER (waited = days) AS recorded_count
        FROM (SELECT DISTINCT waited AS days FROM waits) JOIN waits ON waited >= days GROUP BY days)
    SELECT *, 1 - product(1 - recorded_count / waiting_count) OVER (ORDER BY days) AS recorded_share FROM counted"""
