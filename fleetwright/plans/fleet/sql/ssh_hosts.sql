WITH targets AS (
    SELECT site, try_cast(aliases AS JSON) AS aliases, unnest(['prod', 'stage']) AS target
    FROM installs
    WHERE env = 'local'
), found AS (
    SELECT *, nullif(split_part(split_part((aliases -> ('@' || target)) ->> 'ssh', '/', 1), ':', 1), '') AS aliased
    FROM targets
)
SELECT site, target, coalesce(aliased, site || if(target = 'prod', '-l', '-s')) AS host,
       aliased IS NOT NULL AS from_alias
FROM found
