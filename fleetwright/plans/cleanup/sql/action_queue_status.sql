SELECT site, env, status, count(*) AS actions, min(scheduled_at) AS oldest, max(scheduled_at) AS newest,
       status = 'failed' AS removable
FROM wp_actions
GROUP BY site, env, status
