-- The colon-separated fields of every value that is base64 of UTF-8 text.
WITH decoded AS (
    SELECT report_id, string_split(try(decode(from_base64(packed))), ':') AS fields
    FROM terminal_status
    WHERE regexp_full_match(packed, '[A-Za-z0-9+/]*={0,2}') AND length(packed) % 4 = 0
)
SELECT report_id, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS field_index,
       unnest(fields) AS field_value
FROM decoded
