WITH uploads AS (
    SELECT DISTINCT site, env, path, size, mtime, path[20:] AS name
    FROM file_listings WHERE starts_with(path, 'wp-content/uploads/')
), claims AS (
    SELECT meta.site, meta.env, meta_value, posts.id IS NOT NULL AS owned
    FROM wp_postmeta meta LEFT JOIN wp_posts posts
      ON (posts.site, posts.env) = (meta.site, meta.env) AND posts.id = meta.post_id AND post_type = 'attachment'
    WHERE meta_key = '_wp_attached_file' AND meta_value <> ''
)
SELECT uploads.site, uploads.env, path, if(count(owned) > 0, 'attachment_gone', 'unclaimed') AS reason, size, mtime
FROM uploads LEFT JOIN claims ON claims.site = uploads.site AND claims.env = uploads.env
 AND meta_value IN (name, regexp_replace(name, '-[0-9]+x[0-9]+(\.[^./]*)\z', '\1'))
GROUP BY uploads.site, uploads.env, path, size, mtime
HAVING NOT coalesce(bool_or(owned), false)
