-- The installs that know their own URL.
SELECT site, env, option_value AS url FROM wp_options WHERE option_name = 'siteurl' AND option_value <> ''
