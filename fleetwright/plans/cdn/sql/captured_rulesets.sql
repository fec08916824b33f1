-- Each rulesets response with the rulesets of the cache phase that it lists.
SELECT check_id, zone_name, captured_at, ok,
       [r FOR r IN json_extract(result, '$[*]') IF (r ->> 'phase') = 'http_request_cache_settings'] AS listed,
       [r ->> 'id' FOR r IN listed IF (r ->> 'id') IS NOT NULL][1] AS ruleset_id
FROM {{api_responses}}
WHERE step = 'rulesets'
