SELECT site, env, rule_name, count(*) AS loose_rows,
       count(*) FILTER (rule_name = 'fixed_keys'
                        OR regexp_matches(meta_key, '^_(transient|site_transient|seopress)_')) AS strict_rows,
       coalesce(sum(strlen(meta_value)), 0)::BIGINT AS value_bytes
FROM {{marked_postmeta}} UNPIVOT (matched FOR rule_name IN (transient, seo, fixed_keys))
WHERE matched
GROUP BY ALL
