"""DuckDB SQL equivalents of the queries in ``plans.scoring``."""

from tickertone.plans.evaluation_sql import LOG_LOSS, classification_report_sql
from tickertone.plans.features_sql import FINITE_FEATURE_ROWS
from tickertone.schemas import FEATURES

_SPLIT_INPUT = (
    "CASE node.feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
    + " END"
)


def _tree_traversal_ctes(features_sql: str, key_col: str) -> str:
    """Build CTEs for the feature rows (``inputs``) and the leaf each row reaches in each tree (``leaves``)."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({features_sql}),
    walk AS (
        SELECT {key_col}, unnest((SELECT list(DISTINCT tree_no) FROM saved_trees)) AS tree_no, 1 AS node_no FROM inputs
        UNION ALL
        SELECT {key_col}, tree_no, 2 * node_no + (NOT coalesce({_SPLIT_INPUT} < split_value, missing_left))::INT
        FROM walk JOIN saved_trees AS node USING (tree_no, node_no) JOIN inputs USING ({key_col})
        WHERE node.feature <> 'leaf'
    ),
    leaves AS (SELECT * FROM walk JOIN saved_trees USING (tree_no, node_no) WHERE feature = 'leaf')"""


def with_predictions(features_sql: str, key_col: str) -> str:
    """Return SQL that adds the saved model's predictions. ``key_col`` must uniquely identify each row."""
    return f"""{_tree_traversal_ctes(features_sql, key_col)}
    SELECT inputs.*, 1 / (1 + exp(-coalesce(margin, 0))) AS pred_prob, (pred_prob >= 0.5)::INT AS pred_label
    FROM inputs LEFT JOIN (SELECT {key_col}, sum(leaf_value) AS margin FROM leaves GROUP BY ALL) USING ({key_col})"""


SCORED_ROWS = with_predictions(FINITE_FEATURE_ROWS, "row_id")

SAVED_MODEL_REPORT = f"""
    SELECT * EXCLUDE (model_name)
    FROM ({classification_report_sql(f"SELECT *, 'saved' AS model_name FROM ({SCORED_ROWS}) WHERE label IN (0, 1)")})"""

STAGED_SCORES = f"""{_tree_traversal_ctes(f"SELECT * FROM ({FINITE_FEATURE_ROWS}) WHERE label IN (0, 1)", "row_id")}
    SELECT tree_no AS tree_count, count(*) AS row_count, avg(((pred_prob >= 0.5)::INT = label)::INT) AS accuracy,
        {LOG_LOSS} AS log_loss
    FROM (
        SELECT tree_no, label, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no))) AS pred_prob
        FROM leaves JOIN inputs USING (row_id)
    )
    GROUP BY ALL"""


def with_rounded_predictions(features_sql: str) -> str:
    """Return SQL that adds the saved model's predictions, computed on features rounded to eight decimal places."""
    rounded_columns = ", ".join(
        f"CASE WHEN isfinite({name}) THEN round({name}, 8) END AS {name}"
        for name in FEATURES
    )
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({features_sql}))
    SELECT numbered.* EXCLUDE (row_no), pred_prob, pred_label
    FROM numbered JOIN ({with_predictions(f"SELECT row_no, {rounded_columns} FROM numbered", "row_no")}) USING (row_no)"""
