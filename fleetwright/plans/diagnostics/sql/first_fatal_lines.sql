SELECT run_id, trial_no, (row_number() OVER (PARTITION BY run_id, trial_no ORDER BY line_no))::INT AS match_no,
       line_no, line
FROM {{read_debug_logs}} SEMI JOIN (SELECT * FROM diag_trials WHERE request_ok) USING (run_id, trial_no)
WHERE is_fatal
QUALIFY match_no <= if(trial_no = 0, 3, 2)
