SELECT site, post_id, video_id,
       (row_number() OVER (PARTITION BY site, post_id ORDER BY video_id))::INT AS video_no, source_url
FROM (
    SELECT DISTINCT site, id AS post_id, guid AS source_url,
           unnest(regexp_extract_all(post_content, 'player\.clips\.example/video/([0-9]+)', 1)) AS video_id
    FROM wp_posts
    WHERE env = 'prod'
)
