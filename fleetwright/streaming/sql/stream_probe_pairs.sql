SELECT * FROM {{cache_probe_pairs}}
