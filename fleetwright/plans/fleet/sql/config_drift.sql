WITH wanted AS (
    SELECT site, config,
           unnest(['DISABLE_WP_CRON', 'WP_MEMORY_LIMIT', 'WP_MAX_MEMORY_LIMIT', 'AUTOSAVE_INTERVAL',
                   'WP_POST_REVISIONS', 'WP_DEBUG', 'WP_DEBUG_LOG', 'WP_DEBUG_DISPLAY', 'SAVEQUERIES']) AS constant_name,
           unnest(['true', '512M', '1024M', '300', '3', 'true', 'true', 'false', 'false']) AS target_value
    FROM installs
    WHERE env = 'local'
)
SELECT site, constant_name,
       CASE WHEN defined IS NOT NULL THEN defined
            WHEN constant_name IN ('DISABLE_WP_CRON', 'WP_DEBUG') THEN 'false'
            WHEN constant_name = 'WP_POST_REVISIONS' THEN 'unlimited'
            ELSE 'not set' END AS current_value,
       target_value, defined IS NOT NULL AS is_set, current_value <> target_value AS changed
FROM (SELECT *, [c.value FOR c IN config IF c.name = constant_name][1] AS defined FROM wanted)
