WITH latest AS (
    SELECT zone_name, ruleset_id
    FROM {{captured_rulesets}}
    WHERE ok AND zone_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY captured_at DESC, check_id DESC) = 1
), rules (rule_no, terms, edge_ttl, browser_ttl) AS (
    VALUES
    (1, ['http.request.uri.path contains "' || v
         FOR v IN ['/wp-content/uploads/', '/wp-content/themes/', '/wp-includes/']], 2592000, 604800),
    (2, ['http.request.uri.path contains "' || v FOR v IN ['/cart', '/checkout', '/my-account']]
        || ['http.cookie contains "' || v FOR v IN ['woocommerce_cart_hash', 'woocommerce_items_in_cart']], NULL, NULL),
    (3, ['http.request.uri.path.extension eq "' || v FOR v IN ['css', 'js', 'woff2', 'woff', 'ttf']], 2592000, 604800),
    (4, ['http.request.uri.path.extension eq "' || v
         FOR v IN ['jpg', 'jpeg', 'png', 'gif', 'webp', 'avif', 'svg', 'ico']], 2592000, 2592000)
)
SELECT zone_name, rule_no, if(ruleset_id IS NULL, 'create', 'update') AS action, ruleset_id,
       '(' || array_to_string(terms, '") or (') || '")' AS expression,
       rule_no <> 2 AS cacheable, edge_ttl::BIGINT AS edge_ttl, browser_ttl::BIGINT AS browser_ttl
FROM (SELECT *, unnest([1, 2, 3, 4]) AS rule_no FROM latest) JOIN rules USING (rule_no)
