WITH RECURSIVE links AS (
    SELECT zone_name, path, first(redirect_to ORDER BY requested_at DESC, request_id DESC) AS target
    FROM edge_requests
    WHERE status IN (301, 302, 303, 307, 308) AND path IS NOT NULL AND redirect_to IS NOT NULL
    GROUP BY ALL
), walks AS (
    SELECT zone_name, path, target, [path] AS seen FROM links
    UNION ALL
    SELECT w.zone_name, w.path, l.target, list_append(seen, l.path)
    FROM walks w JOIN links l ON l.zone_name = w.zone_name AND l.path = w.target
    WHERE NOT list_contains(seen, l.path)
)
SELECT zone_name, path,
       CASE WHEN NOT list_contains(seen, target) THEN target END AS final_target,
       CASE WHEN NOT list_contains(seen, target) THEN len(seen)::INT END AS hops,
       list_contains(seen, target) AS loops
FROM walks
QUALIFY row_number() OVER (PARTITION BY zone_name, path ORDER BY len(seen) DESC) = 1
