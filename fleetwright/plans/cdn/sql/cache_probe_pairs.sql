WITH probes AS {{probe_statuses}}
SELECT a.check_id, split_part(a.step, '_', 1) AS kind, a.status AS first_status, b.status AS second_status,
       b.status IS NOT DISTINCT FROM 'HIT' AND a.status IS DISTINCT FROM 'HIT' AS warmed,
       greatest(a.captured_at, b.captured_at) AS paired_at
FROM probes a JOIN probes b ON b.check_id = a.check_id AND b.step = replace(a.step, '1', '2')
WHERE a.step LIKE '%1'
