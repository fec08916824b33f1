SELECT site, env, meta_id, post_id, meta_key, coalesce(strlen(meta_value), 0) AS value_bytes
FROM {{marked_postmeta}}
WHERE orphaned
