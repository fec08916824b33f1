SELECT site, env,
       (row_number() OVER (PARTITION BY site, env ORDER BY total_bytes DESC NULLS LAST, table_name))::INT AS size_rank,
       table_name, total_bytes,
       (((total_bytes::HUGEINT * 100 + 524288) // 1048576)::BIGINT * 0.01)::DECIMAL(20, 2) AS size_mb
FROM (SELECT *, data_length + index_length AS total_bytes FROM table_stats)
QUALIFY size_rank <= 5
