SELECT site, count(table_name) AS selected,
       count(*) FILTER (safety = 'SAFE') AS safe,
       count(*) FILTER (safety = 'CAUTION') AS caution,
       count(*) FILTER (safety = 'DANGER') AS danger,
       coalesce(sum(size_mb), 0)::DECIMAL(20, 2) AS total_mb
FROM installs LEFT JOIN (SELECT * FROM {{table_safety_listing}} WHERE table_no IN (1, 3, 5, 99)) USING (site, env)
WHERE env = 'local'
GROUP BY site
