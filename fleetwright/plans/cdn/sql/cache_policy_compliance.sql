SELECT zone_name, count(*) AS requests,
       count(*) FILTER (matched[-1] <> 2) AS static_requests,
       count(*) FILTER (matched[-1] <> 2 AND hit) AS static_hits,
       count(*) FILTER (matched[-1] = 2) AS private_requests,
       count(*) FILTER (matched[-1] = 2 AND hit) AS private_hits,
       static_hits / nullif(static_requests, 0) AS static_hit_rate,
       coalesce(sum(bytes_sent) FILTER (matched[-1] <> 2 AND NOT hit), 0)::BIGINT AS missed_bytes
FROM {{matched_requests}}
GROUP BY zone_name
