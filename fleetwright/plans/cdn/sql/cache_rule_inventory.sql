WITH found AS (
    SELECT s.check_id, s.zone_name, ruleset_id,
           coalesce([coalesce(r ->> 'action', 'null') || ' — ' || coalesce(r ->> 'description', 'null')
                     FOR r IN json_extract(a.result, '$.rules[*]') IF ruleset_id IS NOT NULL], []) AS rules
    FROM {{captured_rulesets}} s LEFT JOIN {{api_responses}} a ON a.check_id = s.check_id AND a.step = 'rules'
)
SELECT check_id, zone_name, ruleset_id, ruleset_id IS NULL AS warning, len(rules)::INT AS rule_count, rules FROM found
