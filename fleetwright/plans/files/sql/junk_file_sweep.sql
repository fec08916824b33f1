SELECT site, env, count(*) FILTER (junk) AS files_removed, count(*) FILTER (NOT junk) AS files_left,
       coalesce(sum(size) FILTER (junk), 0)::BIGINT AS bytes_freed
FROM (SELECT DISTINCT *, string_split(path, '/')[-1] = '.DS_Store' AS junk FROM file_listings)
GROUP BY ALL
