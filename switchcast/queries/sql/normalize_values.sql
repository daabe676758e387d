-- The terminal reports with each column cleaned by its type.
SELECT report_id, terminal_id,
       CASE WHEN year(reported_at) >= 1753 THEN date_trunc('second', reported_at) END
           AS reported_at,
       CASE WHEN year(serviced_on) >= 1753 THEN serviced_on END AS serviced_on,
       left(site_note, 50) AS site_note,
       if(isnan(cash_level), 0, cash_level) AS cash_level,
       is_online,
       CAST(to_json(faults) AS VARCHAR) AS faults,
       CAST(to_json(device) AS VARCHAR) AS device,
       left(packed, 50) AS packed
FROM terminal_status
