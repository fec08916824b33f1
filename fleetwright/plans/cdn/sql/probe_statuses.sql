-- Each captured probe once, with the cache status in its headers.
SELECT DISTINCT check_id, step, captured_at,
       nullif(regexp_extract(
           array_to_string([l FOR l IN string_split(capitals, chr(10)) IF contains(l, 'CF-CACHE-STATUS')], ' '),
           'HIT|MISS|DYNAMIC|BYPASS|EXPIRED|STALE|REVALIDATED'), '') AS status
FROM (
    SELECT *, translate(body, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM cdn_captures
    WHERE step IN ('page_1', 'page_2', 'asset_1', 'asset_2')
)
