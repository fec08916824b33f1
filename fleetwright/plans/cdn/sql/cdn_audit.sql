WITH latest AS (
    SELECT first(check_id ORDER BY captured_at DESC, check_id DESC) AS check_id
    FROM cdn_captures
    WHERE step = 'settings' AND zone_name IS NOT NULL
    GROUP BY zone_name
)
SELECT zone_name, check_id, (count(*) FILTER (f.verdict = 'FAIL'))::INT AS issues,
       (count(*) FILTER (f.verdict = 'WARN'))::INT
           + (check_id NOT IN (SELECT check_id FROM {{captured_rulesets}} WHERE len(listed) > 0))::INT AS warnings,
       if(issues = 0, 'PASS', 'FAIL') AS verdict
FROM {{cdn_audit_settings}} f JOIN latest USING (check_id)
GROUP BY zone_name, check_id
