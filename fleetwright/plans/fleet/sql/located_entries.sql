-- The entries with the local install that each leads to, and their status in a real run.
SELECT e.*, i.site, i.extensions,
       CASE WHEN i.site IS NULL THEN 'skipped' WHEN i.reachable THEN 'success' ELSE 'failed' END AS status
FROM {{registry_entries}} e
LEFT JOIN (SELECT * FROM installs WHERE env = 'local') i ON e.path = '/srv/sites/' || i.site
