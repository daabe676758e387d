-- Active configs that share a feature and outcome.
SELECT config_id, fitur, isocode, is_success,
       count(*) OVER same_key AS group_size,
       max(config_id) OVER same_key AS winner_config_id,
       isocode <> arg_max(isocode, config_id) OVER same_key AS isocode_differs
FROM forecast_config
WHERE is_active = 'Y' AND fitur IS NOT NULL AND isocode IS NOT NULL AND is_success IS NOT NULL
WINDOW same_key AS (PARTITION BY fitur, is_success)
QUALIFY group_size > 1
