SELECT site, substr(path, length('wp-content/themes/' || site || '/') + 1) AS theme_path, action, size, mtime
FROM {{file_comparisons}}
WHERE source = 'local' AND target = 'stage' AND connected AND action <> 'same'
  AND starts_with(path, 'wp-content/themes/' || site || '/')
  AND (regexp_full_match(theme_path, '[^./][^/]*\.php|vendor/autoload\.php')
       OR regexp_matches(theme_path, '^(dist|blocks|acf-json|lib|page-templates|post-types|taxonomies|template-parts)/')
       OR regexp_matches(theme_path, '^(wp-cli|woocommerce|source/php|source/images|vendor/composer)/'))
