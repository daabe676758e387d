-- The first thing that keeps each config from running.
WITH listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               column_to_predict,
               '\s*\[\s*(("[^"]*"|''[^'']*'')\s*(,\s*("[^"]*"|''[^'']*'')\s*)*)?\]\s*'
           ) THEN [
               item[2:-2] FOR item IN regexp_extract_all(column_to_predict, '"[^"]*"|''[^'']*''')
           ] END AS metrics
    FROM forecast_config
),
counted AS (
    SELECT *, (
        SELECT count(DISTINCT trx_date) FROM summary_daily s
        WHERE s.fitur = c.fitur AND s.isocode = c.isocode AND s.is_success = c.is_success
    ) AS history_points
    FROM listed c
)
SELECT config_id,
       CASE WHEN is_active IS DISTINCT FROM 'Y' THEN 'inactive'
            WHEN fitur IS NULL OR isocode IS NULL OR is_success IS NULL THEN 'missing_tag'
            WHEN metrics IS NULL OR len(metrics) = 0 THEN 'bad_metric_list'
            WHEN query_text IS NOT NULL THEN 'templated'
            WHEN column_ds IS DISTINCT FROM 'trx_date' THEN 'bad_time_column'
            WHEN NOT list_has_all(['total_trx', 'total_amount'], metrics) THEN 'unknown_metric'
            WHEN history_points < 2 THEN 'no_history'
            ELSE 'ok' END AS status,
       history_points
FROM counted
