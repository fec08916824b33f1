-- One row for each non-null text cell of the five database tables.
SELECT site, env, 'wp_posts' AS table_name, column_name, cell
FROM wp_posts UNPIVOT (cell FOR column_name IN (post_type, post_status, post_title, post_content, guid))
UNION ALL
SELECT site, env, 'wp_postmeta', column_name, cell
FROM wp_postmeta UNPIVOT (cell FOR column_name IN (meta_key, meta_value))
UNION ALL
SELECT site, env, 'wp_options', column_name, cell
FROM wp_options UNPIVOT (cell FOR column_name IN (option_name, option_value, autoload))
UNION ALL
SELECT site, env, 'wp_users', column_name, cell
FROM wp_users UNPIVOT (cell FOR column_name IN (user_login, user_pass, user_email, user_url, user_role))
UNION ALL
SELECT site, env, 'wp_actions', column_name, cell
FROM wp_actions UNPIVOT (cell FOR column_name IN (hook, status, args))
