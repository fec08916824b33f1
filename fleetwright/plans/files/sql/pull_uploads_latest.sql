SELECT site, path, substr(path, 20, 7) AS upload_month, action, size, mtime
FROM {{file_comparisons}}
WHERE source = 'stage' AND target = 'local' AND connected AND action <> 'same'
  AND regexp_matches(path, '^wp-content/uploads/(2025/01|2024/12)/')
  AND NOT regexp_matches(path, '\.(pdf|docx|zip)$')
