SELECT check_id, step, readable, ok,
       CASE WHEN NOT ok THEN coalesce(document ->> '$.errors[0].message', 'Unknown error') END AS error_message,
       CASE WHEN NOT ok THEN NULL
            WHEN json_type(result) = 'ARRAY' THEN json_array_length(result)
            WHEN coalesce(json_type(result), 'NULL') = 'NULL' THEN 0
            ELSE 1 END::INT AS result_count
FROM {{api_responses}}
