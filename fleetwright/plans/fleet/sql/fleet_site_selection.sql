WITH named AS (SELECT operator_id, scope, name, substr(name, 11) AS short FROM {{registry_entries}}),
chosen AS (
    SELECT 1 AS selection_no, * FROM named
    UNION ALL SELECT 2, * FROM named WHERE name LIKE '%-shop-%'
    UNION ALL SELECT 3, * FROM named WHERE name LIKE 'wordpress-%-blog-%' AND name NOT LIKE '%-live'
    UNION ALL SELECT 4, * FROM named WHERE name NOT LIKE '%-_'
    UNION ALL SELECT 5, * FROM named WHERE short LIKE '_e%' AND name NOT LIKE '%.%'
)
SELECT selection_no, operator_id, scope, name FROM chosen
