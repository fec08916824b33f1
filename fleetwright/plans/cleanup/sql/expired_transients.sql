SELECT t.site, t.env, t.option_name,
       starts_with(t.option_name, '_transient_timeout_') AS exact_prefix,
       substr(t.option_name, 20) AS transient_key,
       CASE WHEN v.option_name IS NOT NULL THEN coalesce(strlen(v.option_value), 0) END AS value_bytes
FROM wp_options t
LEFT JOIN wp_options v
    ON v.site = t.site AND v.env = t.env AND v.option_name = '_transient_' || substr(t.option_name, 20)
WHERE t.option_name LIKE '_transient_timeout_%' AND t.option_value IS NOT NULL
  AND coalesce(try_cast(regexp_extract(t.option_value, '^[\s\v]*([+-]?\d+)', 1) AS DOUBLE), 0) < 1736899200
