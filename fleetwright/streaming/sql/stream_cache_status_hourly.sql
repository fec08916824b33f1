SELECT zone_name, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (capitals = 'HIT') AS hits,
       count(*) FILTER (capitals = 'MISS') AS misses,
       count(*) FILTER (capitals = 'BYPASS') AS bypasses,
       hits / requests AS hit_rate,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (
    SELECT DISTINCT *, translate(cache_status, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM edge_requests
)
GROUP BY zone_name, hour_start
