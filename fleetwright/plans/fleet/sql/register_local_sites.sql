WITH subsites AS (
    SELECT site, operator_id, generate_subscripts(subsite_urls, 1) AS subsite_no, unnest(subsite_urls) AS url
    FROM installs
    WHERE env = 'local'
), requests AS (
    SELECT site, 0 AS subsite_no, operator_id, NULL AS url, 'wordpress-' || site AS name
    FROM installs
    WHERE env = 'local'
    UNION ALL
    SELECT site, subsite_no::INT, operator_id, url,
           'wordpress-' || site || '-' || nullif(
               regexp_split_to_array(if(contains(url, '://'), substr(url, strpos(url, '://') + 3), url), '[/.]')[1], '')
    FROM subsites
)
SELECT *,
       CASE WHEN name IS NULL THEN 'no_slug'
            WHEN operator_id NOT IN (SELECT operator_id FROM {{readable_registries}}) THEN 'unreadable'
            WHEN EXISTS (SELECT 1 FROM {{registry_servers}} s
                         WHERE s.operator_id = r.operator_id AND s.name = r.name) THEN 'exists'
            WHEN EXISTS (SELECT 1 FROM requests o
                         WHERE o.operator_id = r.operator_id AND o.name = r.name
                           AND (o.site, o.subsite_no) < (r.site, r.subsite_no)) THEN 'collision'
            ELSE 'added' END AS outcome
FROM requests r
