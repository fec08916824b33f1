SELECT operator_id, count(name) AS total,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'skipped') AS skipped,
       failed = 0 AS ok,
       coalesce(list_sort(list(name || ': plugin update failed; theme update failed') FILTER (status = 'failed')), [])
           AS failures
FROM registries LEFT JOIN {{located_entries}} USING (operator_id)
GROUP BY operator_id
