WITH derived AS (
    SELECT operator_id, folder,
           string_split(folder, '/wp-content/themes/')[1] AS site_root,
           coalesce([s FOR s IN string_split(site_root, '/') IF s <> ''][-1], '') AS site_name
    FROM (SELECT operator_id, unnest(json_keys(document, '$.projects')) AS folder FROM {{readable_registries}})
)
SELECT *, regexp_full_match(site_name, '[A-Za-z0-9-]+') AS valid_name,
       CASE WHEN starts_with(folder, '/srv/sites/') THEN string_split(folder, '/')[4] END AS top_site,
       site_name IN (SELECT site FROM installs WHERE env = 'local') AS installed
FROM derived
