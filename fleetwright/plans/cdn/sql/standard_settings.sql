-- The list of standard settings.
SELECT map_entries(MAP {
    'always_use_https': 'on', 'http3': 'on', 'early_hints': 'on', 'always_online': 'on', 'websockets': 'on',
    'opportunistic_encryption': 'on', 'tls_1_3': 'on', 'automatic_https_rewrites': 'on', '0rtt': 'on',
    'rocket_loader': 'off', 'browser_cache_ttl': '0', 'ssl': 'strict', 'min_tls_version': '1.2',
    'minify': 'css=off html=off js=off'
})
