"""DuckDB SQL reference query for the training table's train/test split sizes."""

from lapsewise.plans.policies_sql import TRAIN_COUNT_CTES

SPLIT_SIZES = f"""
WITH classes AS (
    SELECT 1 AS label, count(*) // 2 AS class_rows FROM policyholders
    UNION ALL SELECT 0, count(*) - count(*) // 2 FROM policyholders
), {TRAIN_COUNT_CTES}
SELECT 'train' AS subset, label AS churn, train_rows AS n_rows, class_rows FROM quotas
UNION ALL SELECT 'test', label, class_rows - train_rows, class_rows FROM quotas
"""
