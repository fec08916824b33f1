WITH plugins AS (
    SELECT site, e.name AS plugin, coalesce(bool_or(e.status IN ('active', 'active-network')), false) AS is_on
    FROM installs, unnest(extensions) AS u(e)
    WHERE env = 'local' AND e.kind = 'plugin'
    GROUP BY ALL
)
SELECT site, plugin, 'deactivate' AS action, true AS installed
FROM plugins
WHERE is_on AND plugin IN ('jetpack', 'google-listings-and-ads', 'woocommerce-services',
                           'official-mailerlite-sign-up-forms', 'woo-mailerlite', 'gravitysmtp', 'wp-seopress',
                           'wp-seopress-pro', 'akismet', 'instagram-feed', 'feeds-for-youtube', 'acf-theme-code-pro')
UNION ALL
SELECT site, 'query-monitor', 'activate', is_on IS NOT NULL
FROM installs LEFT JOIN (SELECT * FROM plugins WHERE plugin = 'query-monitor') USING (site)
WHERE env = 'local' AND is_on IS NOT TRUE
