"""DuckDB reference queries for the `blending` jobs that need neither iteration nor a linear solver."""

_AUC = r"('0.' || nullif(regexp_extract(file_name, '\.([0-9]+)\.csv$', 1), ''))::DOUBLE"

MODELS_AND_SCORES = f"""
    WITH models AS (
        SELECT file_name, auc, (row_number() OVER (ORDER BY auc DESC, file_name) - 1)::INT AS model_no
        FROM (SELECT DISTINCT file_name, {_AUC} AS auc FROM prediction_rows) WHERE auc IS NOT NULL),
    scores AS (SELECT file_name, transactionid, avg(isfraud) AS score FROM prediction_rows GROUP BY ALL)"""

_ERROR_COUNTS = """
    SELECT file_name,
        (SELECT count(*) FROM sample_submission) - count(DISTINCT transactionid) FILTER (asked) AS n_missing_ids,
        count(DISTINCT transactionid) FILTER (NOT asked) AS n_unknown_ids,
        count(DISTINCT transactionid) FILTER (copies > 1) AS n_repeated_ids,
        count(*) FILTER (isfraud IS NULL) AS n_null_scores,
        count(*) FILTER (isfraud < 0 OR isfraud > 1) AS n_out_of_range
    FROM (
        SELECT *, transactionid IN (SELECT transactionid FROM sample_submission) AS asked,
            count(*) OVER (PARTITION BY file_name, transactionid) AS copies
        FROM prediction_rows)
    GROUP BY file_name"""

SUBMISSION_VALIDATION = f"""
    SELECT *, n_missing_ids + n_unknown_ids + n_repeated_ids + n_null_scores + n_out_of_range = 0 AS is_valid
    FROM ({_ERROR_COUNTS})"""

SCALED_SCORES = f"""{MODELS_AND_SCORES}
    SELECT *, (score - min(score) OVER file) / nullif(max(score) OVER file - min(score) OVER file, 0) AS scaled
    FROM scores WINDOW file AS (PARTITION BY file_name)"""

SCORE_MATRIX = f"""{MODELS_AND_SCORES},
    by_model AS (
        SELECT transactionid, map(list(model_no::BIGINT), list(score)) AS found, count(score)::INT AS n_scores,
            avg(score) AS mean_score, (SELECT count(*) FROM models) AS n_models
        FROM scores JOIN models USING (file_name) GROUP BY transactionid)
    SELECT transactionid, list_transform(range(n_models), lambda number: found[number]) AS scores, n_scores, mean_score
    FROM by_model"""

_CORRELATIONS = f"""{MODELS_AND_SCORES},
    shared AS (
        SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_ids,
            covar_samp(a.score, b.score) AS covariance,
            CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score) THEN corr(a.score, b.score) END
                AS correlation
        FROM scores a JOIN scores b USING (transactionid)
        WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY a.file_name, b.file_name),
    correlations AS (
        SELECT file_a, file_b, coalesce(n_ids, 0) AS n_ids, covariance, correlation
        FROM (SELECT file_name AS file_a, unnest((SELECT list(file_name) FROM models)) AS file_b FROM models)
        LEFT JOIN shared USING (file_a, file_b))"""

MODEL_CORRELATIONS = f"{_CORRELATIONS} SELECT * FROM correlations"

MEAN_CORRELATIONS = f"""{_CORRELATIONS}
    SELECT *, coalesce(place <= 6, false) AS chosen
    FROM (
        SELECT file_name, model_no, avg(correlation) AS mean_correlation,
            CASE WHEN count(correlation) > 0
                THEN row_number() OVER (ORDER BY avg(correlation), model_no)::INT END AS place
        FROM models JOIN correlations ON file_name = file_a GROUP BY file_name, model_no)"""

RUN_AUCS = """
    SELECT run_name, count(*) AS n_rows,
        (sum(middle_rank * isfraud) - sum(isfraud) * (sum(isfraud) + 1) / 2)
        / nullif(sum(isfraud) * sum(1 - isfraud), 0)
            AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY run_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS middle_rank
        FROM (SELECT run_name, transactionid, avg(DISTINCT score) AS score FROM holdout_scores GROUP BY ALL)
        JOIN (SELECT transactionid, isfraud FROM train_transaction) USING (transactionid)
        WHERE score IS NOT NULL AND isfraud IS NOT NULL)
    GROUP BY run_name"""
