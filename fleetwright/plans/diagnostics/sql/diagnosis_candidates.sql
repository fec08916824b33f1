SELECT site, e.name AS plugin, (row_number() OVER (PARTITION BY site ORDER BY min(place)))::INT AS test_order
FROM (SELECT site, env, unnest(extensions) AS e, generate_subscripts(extensions, 1) AS place FROM installs)
WHERE env = 'local' AND e.kind = 'plugin' AND e.status = 'active'
  AND e.name NOT IN ('', 'wordfence', 'akismet', 'updraftplus')
GROUP BY site, e.name
