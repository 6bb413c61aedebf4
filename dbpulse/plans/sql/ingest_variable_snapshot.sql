-- Hourly server settings with a numeric flag per value.
SELECT target_id, collect_time, name AS variable_name, value AS variable_value,
       CASE WHEN regexp_matches(value, '^-?[0-9]+(\.[0-9]+)?$') THEN 'Y' ELSE 'N' END AS is_numeric_yn
FROM setting_snapshots WHERE scope = 'variable'
