"""DuckDB SQL reference queries for the evaluation jobs."""

from lapsewise.functions.expressions_sql import safe_ratio_sql

OBSERVED = "observed AS (SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND observed_churn IN (0, 1))"

OUTCOME_COUNTS = """
count(*) FILTER (observed_churn = 1 AND score > 0.5) AS tp, count(*) FILTER (observed_churn = 0 AND score > 0.5) AS fp,
count(*) FILTER (observed_churn = 1 AND score <= 0.5) AS fn, count(*) FILTER (observed_churn = 0 AND score <= 0.5) AS tn
"""
ACCURACY = f"{safe_ratio_sql('tp + tn', 'tp + fp + fn + tn')} AS accuracy"
F1 = f"{safe_ratio_sql('2 * tp', '2 * tp + fp + fn')} AS f1"

_PRECISION_RECALL = f'{safe_ratio_sql("tp", "tp + fp")} AS "precision", {safe_ratio_sql("tp", "tp + fn")} AS recall'

# AUC via the Mann-Whitney U statistic, using the mid-rank of each score within its group.
_AUC = """
(sum(mid_rank * observed_churn) - sum(observed_churn) * (sum(observed_churn) + 1) / 2)
    / nullif(sum(observed_churn) * sum(1 - observed_churn), 0) AS roc_auc
"""

_CANDIDATE_THRESHOLDS = f"""{OBSERVED},
steps AS (
    SELECT model_name, score AS threshold, sum(observed_churn) AS ones, sum(1 - observed_churn) AS zeros
    FROM observed GROUP BY ALL
),
candidates AS (
    SELECT *, sum(ones) OVER downwards::BIGINT AS tp, sum(zeros) OVER downwards::BIGINT AS fp,
        sum(ones) OVER model::BIGINT AS all_ones, sum(zeros) OVER model::BIGINT AS all_zeros,
        row_number() OVER downwards AS place, lead((ones, zeros)) OVER downwards AS next_step
    FROM steps
    WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
)
"""


def _mid_rank(partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, score)"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY score) + ({tie_count} - 1) / 2 AS mid_rank"


MODEL_METRICS = f"""
WITH {OBSERVED}, counts AS (SELECT model_name, count(*) AS n_scores, {OUTCOME_COUNTS} FROM observed GROUP BY model_name)
SELECT model_name, n_scores, {ACCURACY}, {_PRECISION_RECALL}, {F1} FROM counts
"""

CONFUSION_COUNTS = f"""
WITH {OBSERVED},
cells AS (
    SELECT model_name, unnest([0, 0, 1, 1]) AS observed_churn, unnest([0, 1, 0, 1]) AS predicted_churn
    FROM (SELECT DISTINCT model_name FROM observed)
)
SELECT model_name, observed_churn, predicted_churn, count(score_id) AS n_scores
FROM cells LEFT JOIN (SELECT *, (score >= 0.5)::INT AS predicted_churn FROM observed)
    USING (model_name, observed_churn, predicted_churn)
GROUP BY ALL
"""

CROSS_ENTROPY = f"""
WITH {OBSERVED}, foreseen AS (SELECT model_name, if(observed_churn = 1, score, 1 - score) AS q FROM observed)
SELECT model_name, count(*) AS n_scores, avg(-ln(greatest(q, 1e-15))) AS mean_loss,
    count(*) FILTER (q < 1e-15) AS n_clipped
FROM foreseen GROUP BY model_name
"""

ROC_POINTS = f"""
WITH {_CANDIDATE_THRESHOLDS},
points AS (
    SELECT model_name, threshold, fp, tp, all_zeros, all_ones FROM candidates
    WHERE place = 1 OR next_step IS DISTINCT FROM (ones, zeros)
    UNION ALL SELECT model_name, NULL, 0, 0, all_zeros, all_ones FROM candidates WHERE place = 1
)
SELECT model_name, threshold, fp, tp, fp / nullif(all_zeros, 0) AS fpr, tp / nullif(all_ones, 0) AS tpr FROM points
"""

ROC_AUC = f"""
WITH {OBSERVED},
areas AS (
    SELECT model_name, sum(observed_churn)::BIGINT AS n_positive, sum(1 - observed_churn)::BIGINT AS n_negative, {_AUC}
    FROM (SELECT *, {_mid_rank("model_name")} FROM observed) GROUP BY model_name
)
SELECT *, CASE WHEN roc_auc IS NOT NULL THEN rank() OVER (ORDER BY roc_auc DESC NULLS LAST)::INT END AS auc_rank
FROM areas
"""

BEST_THRESHOLDS = f"""
WITH {_CANDIDATE_THRESHOLDS}, counts AS (SELECT model_name, threshold, tp, fp, all_ones - tp AS fn FROM candidates)
SELECT *, {_PRECISION_RECALL}, {F1} FROM counts
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

CHANNEL_METRICS = f"""
WITH {OBSERVED},
placed AS (
    SELECT observed.*, coalesce(channel, 'unknown') AS channel FROM observed LEFT JOIN policies USING (policy_id)
),
counts AS (
    SELECT model_name, channel, count(*) AS n_scores, {OUTCOME_COUNTS}, {_AUC}
    FROM (SELECT *, {_mid_rank("model_name, channel")} FROM placed) GROUP BY model_name, channel
)
SELECT model_name, channel, n_scores, {ACCURACY}, {F1}, roc_auc FROM counts
"""

AGENT_CALL_LISTS = """
WITH latest AS (
    SELECT * FROM score_log WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name, policy_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
),
running AS (SELECT policy_id, coalesce(agent, 'unknown') AS agent FROM policies WHERE churnlabel IS NULL)
SELECT model_name, agent,
    row_number() OVER (PARTITION BY model_name, agent ORDER BY score DESC, policy_id)::INT AS risk_rank,
    policy_id, score
FROM latest JOIN running USING (policy_id)
QUALIFY risk_rank <= 5
"""

LIFT_BY_DECILE = f"""
WITH {OBSERVED},
ranked AS (
    SELECT *, avg(observed_churn) OVER model AS overall_rate, sum(observed_churn) OVER model AS all_churned,
        10 * (row_number() OVER (model ORDER BY score DESC, score_id) - 1) // count(*) OVER model + 1 AS tenth
    FROM observed WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, tenth::INT AS decile, count(*) AS n_rows, sum(observed_churn)::BIGINT AS n_churned,
    min(score) AS min_score, avg(score) AS mean_score, avg(observed_churn) AS churn_rate,
    avg(observed_churn) / nullif(overall_rate, 0) AS lift,
    sum(sum(observed_churn)) OVER (PARTITION BY model_name ORDER BY tenth) / nullif(all_churned, 0) AS captured_share
FROM ranked GROUP BY model_name, tenth, overall_rate, all_churned
"""
