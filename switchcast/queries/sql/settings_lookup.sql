-- Each config's latest alert ratio.
SELECT config_id, key_group, key_name, key_value
FROM forecast_config JOIN job_settings ON key_group = fitur AND key_name = 'alert_ratio'
QUALIFY seq = max(seq) OVER (PARTITION BY config_id)
