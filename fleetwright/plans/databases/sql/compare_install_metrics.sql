WITH sides AS (
    SELECT site, metric,
           max(figure) FILTER (env = 'prod') AS before_value,
           max(figure) FILTER (env = 'local') AS after_value
    FROM {{install_measures}} UNPIVOT (figure FOR metric IN (db_bytes, postmeta_rows, active_plugins))
    WHERE env IN ('prod', 'local')
    GROUP BY ALL
), saved AS (
    SELECT *,
           CASE WHEN metric <> 'active_plugins' AND before_value > after_value
                THEN before_value - after_value END AS saved,
           (saved >= 1024)::INT + (saved >= 1048576)::INT + (saved >= 1073741824)::INT AS unit
    FROM sides
)
SELECT site, metric, before_value, after_value, saved,
       CASE WHEN metric = 'postmeta_rows' THEN format('{:,}', saved)
            WHEN unit = 0 THEN saved || ' B'
            ELSE printf('%.2f %s', saved / pow(1024, unit), ['KB', 'MB', 'GB'][unit]) END AS saved_text
FROM saved
