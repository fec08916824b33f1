SELECT plugin, count(*) AS tests,
       count(*) FILTER (outcome = 'culprit') AS cures,
       count(DISTINCT site) FILTER (outcome = 'culprit') AS sites_cured,
       cures / tests AS cure_rate,
       rank() OVER (ORDER BY cures DESC) AS plugin_rank
FROM {{plugin_diagnosis}}
WHERE outcome IN ('culprit', 'still_failing') AND plugin IS NOT NULL
GROUP BY plugin
