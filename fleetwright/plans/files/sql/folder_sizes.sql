WITH placed AS (
    SELECT site, env, size,
           unnest([left(path, n) FOR n IN range(length(path) + 1) IF n = 0 OR path[n] = '/']) AS folder
    FROM (SELECT DISTINCT * FROM file_listings)
)
SELECT site, env, folder, (length(folder) - length(replace(folder, '/', '')))::INT AS depth, count(*) AS files,
       coalesce(sum(size), 0)::BIGINT AS total_bytes, count(*) - count(size) AS unknown_sizes
FROM placed
GROUP BY site, env, folder
