-- The registries whose document is one whole JSON object.
SELECT operator_id, try_cast(document AS JSON) AS document
FROM registries
WHERE json_type(try_cast(document AS JSON)) = 'OBJECT'
