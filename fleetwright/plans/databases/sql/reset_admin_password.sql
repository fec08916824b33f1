WITH picked AS (
    SELECT site, env,
           min(id) FILTER (user_login = 'admin') AS by_login,
           min(id) FILTER (user_role = 'administrator') AS by_role
    FROM installs LEFT JOIN wp_users USING (site, env)
    WHERE env = 'local'
    GROUP BY ALL
)
SELECT p.site, coalesce(by_login, by_role, 1) AS user_id,
       CASE WHEN by_login IS NOT NULL THEN 'login' WHEN by_role IS NOT NULL THEN 'role' ELSE 'default' END AS picked_by,
       user_login, u.id IS NOT NULL AS updated
FROM picked p LEFT JOIN wp_users u ON u.site = p.site AND u.env = p.env AND u.id = coalesce(by_login, by_role, 1)
