SELECT request_id, matched[-1] AS rule_no,
       CASE WHEN rule_no IS NULL THEN 'default' WHEN rule_no = 2 THEN 'bypass' ELSE 'cache' END AS action,
       CASE WHEN action = 'cache' THEN 2592000 END::BIGINT AS edge_ttl,
       CASE WHEN rule_no IN (1, 3) THEN 604800 WHEN rule_no = 4 THEN 2592000 END::BIGINT AS browser_ttl
FROM {{matched_requests}}
