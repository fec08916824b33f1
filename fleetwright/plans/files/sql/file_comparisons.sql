-- Each file beside its counterpart in every other install of its site.
SELECT s.site, s.env AS source, t.env AS target, f.path, f.size, f.mtime, g.size AS target_size,
       if(s.env = 'local', t.reachable, s.reachable) AS connected,
       CASE WHEN g.path IS NULL THEN 'new'
            WHEN f.size = g.size AND f.mtime = g.mtime THEN 'same'
            ELSE 'changed' END AS action
FROM (SELECT DISTINCT * FROM file_listings) f
JOIN installs s ON s.site = f.site AND s.env = f.env
JOIN installs t ON t.site = f.site AND t.env <> f.env
LEFT JOIN (SELECT DISTINCT * FROM file_listings) g ON g.site = f.site AND g.env = t.env AND g.path = f.path
