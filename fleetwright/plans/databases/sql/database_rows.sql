-- One row for each row of the five database tables.
SELECT site, env, 'wp_posts' AS table_name FROM wp_posts
UNION ALL SELECT site, env, 'wp_postmeta' FROM wp_postmeta
UNION ALL SELECT site, env, 'wp_options' FROM wp_options
UNION ALL SELECT site, env, 'wp_users' FROM wp_users
UNION ALL SELECT site, env, 'wp_actions' FROM wp_actions
