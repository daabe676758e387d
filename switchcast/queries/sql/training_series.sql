-- The points of each active config without a template.
WITH stitched AS (
    SELECT *
    FROM (
        SELECT *, 1 AS precedence, 'summary_daily' AS source_table FROM summary_daily
        UNION ALL SELECT *, 2, 'summary_h1' FROM summary_h1
        UNION ALL SELECT *, 3, 'summary_realtime' FROM summary_realtime
    )
    WHERE trx_date IS NOT NULL AND isocode IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY trx_date::DATE, isocode)
),
listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               column_to_predict,
               '\s*\[\s*(("[^"]*"|''[^'']*'')\s*(,\s*("[^"]*"|''[^'']*'')\s*)*)?\]\s*'
           ) THEN [
               item[2:-2] FOR item IN regexp_extract_all(column_to_predict, '"[^"]*"|''[^'']*''')
           ] END AS metrics
    FROM forecast_config
),
wanted AS (
    SELECT config_id, fitur, isocode, is_success, unnest(list_distinct(metrics)) AS metric
    FROM listed
    WHERE is_active = 'Y' AND query_text IS NULL AND column_ds = 'trx_date'
      AND list_has_all(['total_trx', 'total_amount'], metrics)
),
points AS (
    SELECT config_id, metric, trx_date AS ds,
           CAST(sum(if(metric = 'total_trx', total_trx, total_amount)) AS DOUBLE) AS y
    FROM wanted JOIN stitched USING (fitur, isocode, is_success)
    WHERE trx_date < TIMESTAMP '2024-01-30 14:30:00'
    GROUP BY ALL
    HAVING y IS NOT NULL
)
SELECT * FROM points
