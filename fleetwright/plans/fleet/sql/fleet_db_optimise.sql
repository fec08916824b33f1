SELECT operator_id, scope, name, status,
       if(status = 'failed', 0, c.expired_transients) AS transients_expired,
       if(status = 'failed', 0, c.orphaned_postmeta) AS orphaned_postmeta,
       if(status = 'failed', 0, c.auto_drafts) AS auto_drafts,
       if(status = 'failed', 0, c.stale_edit_locks) AS edit_locks,
       CASE WHEN status <> 'skipped' THEN status = 'success' END AS db_optimised
FROM {{located_entries}} LEFT JOIN (SELECT * FROM {{cleanup_rule_counts}} WHERE env = 'local') c USING (site)
