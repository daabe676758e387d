-- The latest value of every setting, and the number of settings in its group.
WITH latest AS (
    SELECT key_group, key_name, key_value
    FROM job_settings
    WHERE key_group IS NOT NULL AND key_name IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY key_group, key_name)
)
SELECT *, CAST(count(*) OVER (PARTITION BY key_group) AS INTEGER) AS map_size FROM latest
