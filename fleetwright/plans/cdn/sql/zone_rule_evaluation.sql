WITH versions AS (
    SELECT * FROM {{api_responses}}
    WHERE step = 'rules' AND ok
    QUALIFY row_number() OVER (PARTITION BY zone_name, captured_at ORDER BY check_id DESC) = 1
), rules AS (
    SELECT check_id, try_cast(r.key AS INT) + 1 AS rule_no, r.value ->> 'expression' AS expression,
           try_cast(r.value ->> '$.action_parameters.cache' AS BOOLEAN) AS cacheable,
           try_cast(r.value ->> '$.action_parameters.edge_ttl.default' AS BIGINT) AS edge_ttl,
           '\(http\.(request\.uri\.path|request\.uri\.path\.extension|cookie) (contains|eq) "([^"\\]*)"\)' AS term
    FROM versions, json_each(result -> 'rules') r
), terms AS (
    SELECT check_id, rule_no,
           unnest(regexp_extract_all(expression, term, 1)) AS field,
           unnest(regexp_extract_all(expression, term, 2)) AS test,
           unnest(regexp_extract_all(expression, term, 3)) AS wanted
    FROM rules
    WHERE regexp_full_match(expression, term || '( or ' || term || ')*')
), tested AS (
    SELECT request_id, v.check_id, rule_no, test, wanted,
           coalesce(CASE field WHEN 'cookie' THEN cookie WHEN 'request.uri.path' THEN path ELSE extension END, '')
               AS given
    FROM {{matched_requests}} q
    ASOF LEFT JOIN versions v ON v.zone_name = q.zone_name AND q.requested_at >= v.captured_at
    LEFT JOIN terms t ON t.check_id = v.check_id
), decided AS (
    SELECT request_id, check_id,
           max(rule_no) FILTER (if(test = 'eq', given = wanted, contains(given, wanted))) AS rule_no
    FROM tested
    GROUP BY ALL
)
SELECT request_id, check_id, rule_no, cacheable, edge_ttl FROM decided LEFT JOIN rules USING (check_id, rule_no)
