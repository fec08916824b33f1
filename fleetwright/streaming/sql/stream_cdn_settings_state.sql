SELECT zone_name, setting_id, setting_value, check_id, captured_at
FROM {{captured_settings}}
WHERE zone_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_name, setting_id ORDER BY captured_at DESC, check_id DESC) = 1
