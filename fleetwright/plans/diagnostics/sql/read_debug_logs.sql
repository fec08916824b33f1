WITH logs AS (
    SELECT DISTINCT run_id, trial_no, regexp_extract_all(debug_log, '[^\n]*\n|[^\n]+') AS lines FROM diag_trials
), lines AS (
    SELECT run_id, trial_no, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '\r?\n$', '') AS line
    FROM logs
), stamped AS (
    SELECT *, regexp_extract(line, '^\[(\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d) UTC\]', 1) AS stamp,
           try_strptime(stamp, '%d-%b-%Y %H:%M:%S') AS parsed
    FROM lines
)
SELECT run_id, trial_no, line_no, line,
       CASE WHEN strftime(parsed, '%d-%b-%Y %H:%M:%S') = stamp AND year(parsed) > 0 THEN parsed END AS logged_at,
       CASE WHEN stamp <> '' AND substr(line, 27) LIKE ' PHP %:%'
            THEN split_part(substr(line, 32), ':', 1) END AS level,
       contains(line, 'Fatal error') AS is_fatal
FROM stamped
