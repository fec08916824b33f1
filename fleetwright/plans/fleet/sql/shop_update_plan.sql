SELECT shop.site, coalesce(hosts.host, shop.site || '-l') AS host,
       CASE WHEN shop.reachable THEN 'ready' ELSE 'unreachable' END AS status
FROM installs shop
LEFT JOIN {{ssh_hosts}} hosts ON hosts.site = shop.site AND hosts.target = 'prod'
WHERE shop.env = 'prod'
  AND len([e FOR e IN shop.extensions
           IF e.kind = 'plugin' AND e.name = 'woocommerce' AND e.status IN ('active', 'active-network')]) > 0
