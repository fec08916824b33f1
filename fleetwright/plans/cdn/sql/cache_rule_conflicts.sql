SELECT zone_name, matched[1] AS first_rule_no, matched[-1] AS last_rule_no,
       count(*) AS requests, count(*) FILTER (hit) AS hits
FROM {{matched_requests}}
WHERE len(matched) > 1
GROUP BY ALL
