-- Servers whose current setting differs from the value that more than half of the fleet uses.
WITH cur AS (
    SELECT target_id, lower(name) AS variable_name, value
    FROM setting_snapshots WHERE scope = 'variable'
    QUALIFY row_number() OVER (PARTITION BY target_id, lower(name) ORDER BY collect_time DESC, value DESC NULLS LAST) = 1
), used AS (
    SELECT variable_name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY variable_name) AS total
    FROM cur GROUP BY variable_name, value
)
SELECT c.target_id, c.variable_name, c.value, u.value AS fleet_value, 100.0 * u.n / u.total AS fleet_share_pct
FROM cur c JOIN used u ON u.variable_name = c.variable_name AND 2 * u.n > u.total
WHERE c.value IS DISTINCT FROM u.value
