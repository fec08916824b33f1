WITH visited AS (
    SELECT DISTINCT operator_id, site, 'local' AS env FROM {{located_entries}} WHERE status = 'success'
)
SELECT operator_id, total, s.succeeded + s.failed AS succeeded, skipped,
       coalesce(sum(c.expired_transients), 0)::BIGINT AS transients_expired,
       coalesce(sum(c.orphaned_postmeta), 0)::BIGINT AS orphaned_postmeta,
       coalesce(sum(c.auto_drafts), 0)::BIGINT AS auto_drafts,
       coalesce(sum(c.stale_edit_locks), 0)::BIGINT AS edit_locks
FROM {{fleet_failure_summary}} s
LEFT JOIN visited USING (operator_id)
LEFT JOIN {{cleanup_rule_counts}} c USING (site, env)
GROUP BY ALL
