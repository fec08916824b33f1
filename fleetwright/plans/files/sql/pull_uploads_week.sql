SELECT * FROM {{pull_uploads}} WHERE action IN ('new', 'changed') AND mtime > TIMESTAMP '2025-01-08'
