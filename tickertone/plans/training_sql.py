"""DuckDB SQL for the results of ``plans.training`` that do not require a trained model."""

FOLD_ROLES = """
    SELECT fold, row_id, symbol, trade_date, CASE WHEN day_no < first_test THEN 'train' ELSE 'test' END AS fold_role
    FROM (
        SELECT *, days - (6 - fold) * (days // 6) AS first_test
        FROM (
            SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
            FROM (
                SELECT row_id, symbol, trade_date, dense_rank() OVER (ORDER BY trade_date) - 1 AS day_no,
                    count(DISTINCT trade_date) OVER () AS days
                FROM feature_rows WHERE label IN (0, 1)
            )
        )
    )
    WHERE day_no < first_test + days // 6"""

PURGED_ROLES = f"""
    WITH used AS MATERIALIZED (
        SELECT row_id, symbol, trade_date, label, coalesce(
            (SELECT min(trade_date) FROM feature_rows WHERE symbol = own.symbol AND trade_date > own.trade_date),
            trade_date) AS label_end
        FROM feature_rows AS own WHERE label IN (0, 1)
    ),
    spans AS (
        SELECT fold, min(used.trade_date) AS span_start, max(used.trade_date) AS test_end, max(label_end) AS span_end
        FROM ({FOLD_ROLES}) JOIN used USING (row_id) WHERE fold_role = 'test' GROUP BY fold
    ),
    folds AS (
        SELECT *, (SELECT list_sort(list(DISTINCT trade_date))[:5] FROM used WHERE trade_date > span_end) AS embargo
        FROM spans
    )
    SELECT fold, row_id, symbol, trade_date, label, label_end, CASE
        WHEN trade_date BETWEEN span_start AND test_end THEN 'test'
        WHEN greatest(trade_date, span_start) <= least(label_end, span_end) THEN 'purged'
        WHEN list_contains(embargo, trade_date) THEN 'embargoed'
        ELSE 'train' END AS fold_role
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM used) JOIN folds USING (fold)"""

COMBINATORIAL_ROLES = f"""
    WITH roles AS MATERIALIZED ({PURGED_ROLES})
    SELECT (dense_rank() OVER (ORDER BY one.fold, other.fold))::INTEGER AS fold, row_id, CASE
        WHEN 'test' IN (one.fold_role, other.fold_role) THEN 'test'
        WHEN 'purged' IN (one.fold_role, other.fold_role) THEN 'purged'
        WHEN 'embargoed' IN (one.fold_role, other.fold_role) THEN 'embargoed'
        ELSE 'train' END AS fold_role
    FROM roles AS one JOIN roles AS other USING (row_id) WHERE one.fold < other.fold"""

PATH_BUY_AND_HOLD = f"""
    WITH traded AS (
        SELECT symbol, trade_date, day_return FROM feature_rows
        WHERE row_id IN (SELECT row_id FROM ({FOLD_ROLES}) WHERE fold_role = 'test')
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
    )
    SELECT symbol, unnest([1, 2, 3, 4]) AS path_no, min(trade_date) AS first_date, max(trade_date) AS last_date,
        product(1 + return_next) AS bh_final
    FROM (SELECT *, lead(day_return) OVER (PARTITION BY symbol ORDER BY trade_date) AS return_next FROM traded)
    WHERE isfinite(return_next) GROUP BY symbol"""

LABEL_UNIQUENESS = """
    WITH numbered AS (
        SELECT row_id, symbol, trade_date, label, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no,
            count(DISTINCT trade_date) OVER (PARTITION BY symbol) AS days
        FROM feature_rows
    ),
    moves AS (SELECT *, unnest(range(day_no, least(day_no + 4, days) + 1)) AS move FROM numbered WHERE label IN (0, 1))
    SELECT row_id, symbol, trade_date, arg_min(sharers, move) AS open_labels, avg(1 / sharers) AS uniqueness
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, move) AS sharers FROM moves) GROUP BY ALL"""
