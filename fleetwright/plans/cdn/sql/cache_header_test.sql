SELECT check_id,
       max(status) FILTER (step = 'page_1') AS page_1, max(status) FILTER (step = 'page_2') AS page_2,
       max(status) FILTER (step = 'asset_1') AS asset_1, max(status) FILTER (step = 'asset_2') AS asset_2,
       CASE WHEN 'DYNAMIC' IN (page_1, page_2) THEN 'dynamic'
            WHEN page_2 = 'HIT' THEN 'cached'
            WHEN page_1 = 'MISS' AND page_2 = 'MISS' THEN 'not_caching'
            WHEN coalesce(page_1, page_2) IS NULL THEN 'unknown'
            ELSE 'other' END AS page_verdict,
       CASE WHEN count(*) FILTER (step LIKE 'asset%') = 0 THEN 'not_tested'
            WHEN coalesce(asset_1, asset_2) IS NULL THEN 'unknown'
            WHEN asset_2 = 'HIT' THEN 'working'
            WHEN asset_2 = 'BYPASS' THEN 'bypassed'
            ELSE 'other' END AS asset_verdict,
       page_verdict IN ('not_caching', 'unknown') OR asset_verdict IN ('unknown', 'bypassed', 'other') AS has_issue
FROM {{probe_statuses}}
GROUP BY check_id
HAVING bool_or(step LIKE 'page%')
