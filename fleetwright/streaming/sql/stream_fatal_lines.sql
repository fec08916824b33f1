SELECT DISTINCT run_id, trial_no, line_no, site, started_at, line
FROM {{read_debug_logs}} JOIN diag_trials USING (run_id, trial_no)
WHERE is_fatal
