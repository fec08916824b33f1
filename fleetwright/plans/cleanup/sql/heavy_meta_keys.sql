SELECT meta_key, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM wp_postmeta
WHERE meta_key IS NOT NULL
GROUP BY meta_key
QUALIFY estimated_rows * 200 >= total_rows
