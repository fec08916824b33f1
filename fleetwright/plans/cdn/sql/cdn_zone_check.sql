SELECT audit.*, coalesce(rules.rule_count, 0) AS rule_count, test.page_verdict, test.asset_verdict,
       CASE test.has_issue WHEN true THEN 'potential issues' WHEN false THEN 'working' ELSE 'not tested' END AS caching
FROM {{cdn_audit}} audit
LEFT JOIN {{cache_rule_inventory}} rules ON rules.check_id = audit.check_id
LEFT JOIN {{cache_header_test}} test ON test.check_id = audit.check_id
