SELECT site, env, id,
       lower(coalesce(array_to_string(regexp_extract_all(post_title, '[A-Za-z0-9]+'), '-'), '')) AS slug,
       'feature/' || id || '-' || slug AS branch_name
FROM wp_posts
