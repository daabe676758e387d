-- One row per item of each active config's metric list.
WITH listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               column_to_predict,
               '\s*\[\s*(("[^"]*"|''[^'']*'')\s*(,\s*("[^"]*"|''[^'']*'')\s*)*)?\]\s*'
           ) THEN [
               item[2:-2] FOR item IN regexp_extract_all(column_to_predict, '"[^"]*"|''[^'']*''')
           ] END AS metrics
    FROM forecast_config
)
SELECT config_id, CAST(generate_subscripts(metrics, 1) - 1 AS INTEGER) AS item_index,
       unnest(metrics) AS metric, fitur, isocode, is_success
FROM listed
WHERE is_active = 'Y'
