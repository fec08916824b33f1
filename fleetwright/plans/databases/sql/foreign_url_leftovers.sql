SELECT t.site, t.env, other.env AS other_env, other.url AS other_url,
       count(*) FILTER (contains(cell, other.url)) AS plain_cells,
       count(*) FILTER (NOT contains(cell, other.url)
                        AND contains(cell, replace(other.url, '/', '\/'))) AS escaped_cells
FROM {{text_cells}} t
JOIN {{install_urls}} other ON other.site = t.site AND other.env <> t.env
LEFT JOIN {{install_urls}} own ON own.site = t.site AND own.env = t.env
WHERE other.url IS DISTINCT FROM own.url
GROUP BY ALL
HAVING plain_cells + escaped_cells > 0
