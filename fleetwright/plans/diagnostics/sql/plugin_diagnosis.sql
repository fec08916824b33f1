WITH trials AS (
    SELECT DISTINCT *,
           coalesce(len([l FOR l IN string_split(debug_log, chr(10)) IF contains(l, 'Fatal error')]), 0) AS fatal_lines
    FROM diag_trials
)
SELECT run_id, trial_no, site, plugin, fatal_lines,
       CASE WHEN trial_no = 0 AND request_ok IS NOT TRUE THEN 'unreachable'
            WHEN trial_no = 0 THEN if(fatal_lines > 0, 'failing', 'healthy')
            WHEN run_id IN (SELECT run_id FROM trials WHERE trial_no = 0 AND request_ok AND fatal_lines = 0)
                THEN 'not_needed'
            WHEN deactivated IS NOT TRUE THEN 'not_deactivated'
            WHEN request_ok IS NOT TRUE THEN 'unreachable'
            WHEN fatal_lines = 0 THEN 'culprit'
            ELSE 'still_failing' END AS outcome
FROM trials
