-- Each request once, with the numbers of the standard rules that it matches.
SELECT *, coalesce(regexp_extract(path, '\.([^./]*)$', 1), '') AS extension,
       coalesce(regexp_full_match(cache_status, '[Hh][Ii][Tt]'), false) AS hit,
       if(regexp_matches(path, '/wp-content/uploads/|/wp-content/themes/|/wp-includes/'), [1], [])
           || if(regexp_matches(path, '/cart|/checkout|/my-account')
                 OR regexp_matches(cookie, 'woocommerce_cart_hash|woocommerce_items_in_cart'), [2], [])
           || if(extension IN ('css', 'js', 'woff2', 'woff', 'ttf'), [3], [])
           || if(extension IN ('jpg', 'jpeg', 'png', 'gif', 'webp', 'avif', 'svg', 'ico'), [4], []) AS matched
FROM (SELECT DISTINCT * FROM edge_requests)
