SELECT DISTINCT check_id, zone_name,
       coalesce(nullif(regexp_extract(body, 'href="([^"\n]+\.css[^"\n]*)"', 1), ''),
                nullif(regexp_extract(body, 'src="([^"\n]+\.(?:js|png|jpg|jpeg|webp)[^"\n]*)"', 1), '')) AS found,
       CASE WHEN starts_with(found, 'http') THEN found
            WHEN starts_with(found, '/') THEN 'https://' || zone_name || found
            ELSE 'https://' || zone_name || '/' || found END AS asset_url
FROM cdn_captures
WHERE step = 'html'
