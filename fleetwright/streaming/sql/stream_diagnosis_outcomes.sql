SELECT run_id, coalesce(max(outcome) FILTER (trial_no = 0), 'missing') AS baseline,
       count(DISTINCT trial_no) FILTER (trial_no <> 0) AS trials,
       coalesce(list_sort(list_distinct(list(d.plugin) FILTER (outcome = 'culprit'))), []) AS culprits,
       CASE WHEN baseline = 'healthy' THEN 'healthy'
            WHEN len(culprits) > 0 THEN 'isolated'
            ELSE 'unresolved' END AS verdict,
       max(started_at) AS last_trial_at
FROM {{plugin_diagnosis}} d JOIN diag_trials USING (run_id, trial_no)
GROUP BY run_id
