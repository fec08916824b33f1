-- Each recorded API response once. The result is null unless the response is successful.
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document,
       coalesce(json_type(document) = 'OBJECT', false) AS readable,
       coalesce((document -> 'success')::VARCHAR = 'true', false) AS ok,
       CASE WHEN ok THEN document -> 'result' END AS result
FROM (SELECT DISTINCT * FROM cdn_captures WHERE step IN ('zones', 'settings', 'tiered', 'rulesets', 'rules'))
