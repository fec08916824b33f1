SELECT site, table_name, column_name, count(*) AS cells, sum(len(string_split(cell, url)) - 1)::BIGINT AS hits
FROM {{text_cells}} JOIN {{install_urls}} USING (site, env)
WHERE env = 'prod' AND contains(cell, url)
GROUP BY ALL
