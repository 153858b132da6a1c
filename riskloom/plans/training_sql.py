"""DuckDB SQL equivalent of the month-grouped fold assignment."""

from riskloom.plans.common_sql import MONTH

MONTH_FOLDS = f"""
    WITH RECURSIVE dated AS (
        SELECT transactionid, {MONTH} AS dt_m FROM train_transaction
        WHERE isfraud IS NOT NULL AND transactiondt IS NOT NULL),
    months AS (
        SELECT dt_m, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, dt_m DESC) AS turn
        FROM dated GROUP BY dt_m),
    dealt AS (
        SELECT 0::BIGINT AS turn, NULL::INT AS dt_m, NULL::INT AS fold, [0, 0, 0, 0, 0, 0]::BIGINT[] AS loads
        UNION ALL
        SELECT turn, dt_m, lightest - 1,
            list_transform(loads, lambda held, place: CASE WHEN place = lightest THEN held + n ELSE held END)
        FROM (
            SELECT months.*, loads, list_position(loads, list_min(loads)) AS lightest
            FROM dealt JOIN months ON months.turn = dealt.turn + 1))
    SELECT transactionid, dt_m, fold FROM dated JOIN dealt USING (dt_m)"""
