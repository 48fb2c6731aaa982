"""DuckDB reference queries for ``plans.evaluation``."""

CURRENT_PREDICTIONS = """
    SELECT * FROM prediction_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY model_name, symbol, trade_date)"""

LABELLED_PREDICTIONS = f"SELECT * FROM ({CURRENT_PREDICTIONS}) WHERE label IN (0, 1)"


def classification_report_sql(predictions: str) -> str:
    """Build SQL for a classification report with confusion counts per ``model_name`` in the ``predictions`` query."""
    return f"""
    WITH classes AS MATERIALIZED (
        SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
        FROM (
            SELECT model_name, ['down', 'up'][class + 1] AS class_name, count(*) FILTER (label = class) AS support,
                count(*) FILTER (label = class AND pred_label = 0) AS predicted_down,
                count(*) FILTER (label = class AND pred_label = 1) AS predicted_up,
                coalesce(avg((label = class)::INT) FILTER (pred_label = class), 0) AS precision,
                coalesce(avg((pred_label = class)::INT) FILTER (label = class), 0) AS recall,
                avg((pred_label = label)::INT) AS accuracy
            FROM (SELECT *, unnest([0, 1]) AS class FROM ({predictions})) GROUP BY model_name, class
        )
    )
    SELECT model_name, class_name, support, predicted_down, predicted_up, precision, recall, f1, accuracy FROM classes
    UNION ALL
    SELECT model_name, mean, sum(support)::BIGINT, sum(predicted_down)::BIGINT, sum(predicted_up)::BIGINT,
        sum(precision * weight) / sum(weight), sum(recall * weight) / sum(weight), sum(f1 * weight) / sum(weight),
        max(accuracy)
    FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes)
    GROUP BY ALL"""


CLASS_REPORT = f"SELECT * EXCLUDE (predicted_down, predicted_up) FROM ({classification_report_sql(LABELLED_PREDICTIONS)})"

CONFUSION_COUNTS = f"""
    SELECT model_name, symbol, truth AS label, call AS pred_label,
        count(*) FILTER (days.label = truth AND days.pred_label = call) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS call FROM ({LABELLED_PREDICTIONS})) AS days
    GROUP BY model_name, symbol, truth, call"""

ERRORS_BY_THRESHOLD = f"""
    SELECT model_name, threshold_pct,
        count(*) FILTER (up AND label = 1) AS true_up, count(*) FILTER (up AND label = 0) AS false_up,
        count(*) FILTER (NOT up AND label = 0) AS true_down, count(*) FILTER (NOT up AND label = 1) AS false_down,
        coalesce(true_up / nullif(true_up + false_up, 0), 0) AS precision,
        coalesce(true_up / nullif(true_up + false_down, 0), 0) AS recall, (true_up + true_down) / count(*) AS accuracy
    FROM (
        SELECT *, pred_prob >= threshold_pct::DOUBLE / 100 AS up
        FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({LABELLED_PREDICTIONS}))
    )
    GROUP BY model_name, threshold_pct"""

LOG_LOSS = (
    "avg(-ln(greatest(CASE label WHEN 1 THEN pred_prob ELSE 1 - pred_prob END, 1e-15)))"
)

PROBABILITY_SCORES = f"""
    SELECT model_name, count(*) AS row_count, count(*) FILTER (label = 1) AS up_count, {LOG_LOSS} AS log_loss,
        avg(pow(pred_prob - label, 2)) AS brier,
        (sum(middle_rank * label) - up_count * (up_count + 1) / 2) / nullif(up_count * (row_count - up_count), 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS middle_rank
        FROM ({LABELLED_PREDICTIONS}) WINDOW by_probability AS (PARTITION BY model_name ORDER BY pred_prob)
    )
    GROUP BY model_name"""

CALIBRATION_BINS = f"""
    SELECT model_name, bin_no, count(*) FILTER (own_bin = bin_no) AS row_count,
        avg(pred_prob) FILTER (own_bin = bin_no) AS mean_prob, avg(label) FILTER (own_bin = bin_no) AS up_share
    FROM (SELECT *, least(floor(10 * pred_prob), 9) AS own_bin, unnest(range(10))::INT AS bin_no FROM ({LABELLED_PREDICTIONS}))
    GROUP BY ALL"""

ACCURACY_SUBTOTALS = f"""
    SELECT model_name,
        CASE WHEN symbol IS NULL AND trade_year IS NULL THEN 'all' WHEN symbol IS NULL THEN 'year'
            WHEN trade_year IS NULL THEN 'symbol' ELSE 'symbol_year' END AS grain,
        symbol, trade_year, count(*) AS row_count, count(*) FILTER (pred_label = label) AS right_count,
        right_count / row_count AS accuracy, avg(label) AS always_up_accuracy
    FROM (SELECT *, year(trade_date)::INT AS trade_year FROM ({LABELLED_PREDICTIONS}))
    GROUP BY model_name, CUBE (symbol, trade_year)"""

PAIRED_OUTCOMES = f"""
    WITH outcomes AS MATERIALIZED (SELECT *, pred_label = label AS hit FROM ({LABELLED_PREDICTIONS}))
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
        pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
    FROM outcomes AS a JOIN outcomes AS b USING (symbol, trade_date)
    WHERE a.model_name < b.model_name
    GROUP BY 1, 2"""
