"""DuckDB reference queries that compute the exact results of the vector search and URL filter jobs."""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10"""

URL_VERDICTS = """
    WITH parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    rules (verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
            ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    judged AS (
        SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
        FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1),
    completed AS (
        SELECT *, CASE WHEN rule IS NOT NULL THEN NULL
            WHEN path LIKE '%/wp-login.php%' THEN '**/wp-login.php'
            WHEN host LIKE '%casino%' THEN '*casino*'
            WHEN host LIKE '%-bet_.%' THEN '*-bet?.*'
            WHEN host LIKE '%porn%' THEN '*porn*'
            WHEN '.' || host LIKE '%.xxx' THEN 'xxx' END AS fallback_rule
        FROM judged)
    SELECT * REPLACE (coalesce(verdict, if(fallback_rule IS NULL, 'allow', 'block')) AS verdict) FROM completed"""
