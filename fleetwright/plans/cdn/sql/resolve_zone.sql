WITH zones AS (
    SELECT operator_id, check_id, try_cast(z.key AS INT) AS place,
           z.value ->> 'id' AS zone_id, z.value ->> 'name' AS name
    FROM {{api_responses}}, json_each(result) z
    WHERE step = 'zones'
)
SELECT site, live_domain,
       CASE WHEN name = live_domain THEN 'exact' WHEN name IS NOT NULL THEN 'partial' ELSE 'none' END AS match_kind,
       zone_id, name AS zone_name
FROM installs i LEFT JOIN zones z ON z.operator_id = i.operator_id AND contains(name, nullif(live_domain, ''))
WHERE env = 'prod'
QUALIFY row_number() OVER (PARTITION BY site ORDER BY name <> live_domain, check_id, place) = 1
