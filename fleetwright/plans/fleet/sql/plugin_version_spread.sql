WITH listed AS (
    SELECT e.name AS plugin, e.status, e.update_state, e.version,
           CASE WHEN regexp_full_match(e.version, '[0-9]{1,9}(\.[0-9]{1,9})*')
                THEN try_cast(string_split(e.version, '.') AS INT[]) END AS numbers
    FROM (SELECT site, env, unnest(extensions) AS e, generate_subscripts(extensions, 1) AS place FROM installs)
    WHERE e.kind = 'plugin' AND e.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, env, e.name ORDER BY place) = 1
)
SELECT plugin, count(*) AS install_count,
       count(*) FILTER (status = 'active') AS active_count,
       count(*) FILTER (update_state = 'available') AS pending_count,
       first(version ORDER BY numbers, version) FILTER (numbers IS NOT NULL) AS oldest_version,
       last(version ORDER BY numbers, version) FILTER (numbers IS NOT NULL) AS newest_version,
       count(*) - count(numbers) AS odd_versions
FROM listed
GROUP BY plugin
