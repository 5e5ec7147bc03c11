-- The elements of every file that is a JSON array, each as a map from field name to that field's last value.
WITH elements AS (
    SELECT file_name, generate_subscripts(items, 1) AS element_number, unnest(items) AS element
    FROM (SELECT file_name, json_extract(if(json_valid(content), content, NULL), '$[*]') AS items FROM lead_files)
),
fields AS (
    SELECT file_name, element_number, field.key AS name, arg_max({value: field.value}, field.id).value AS value
    FROM elements, json_each(CASE WHEN json_type(element) = 'OBJECT' THEN element ELSE '{}' END) AS field
    GROUP BY ALL
)
SELECT file_name, element_number, lead
FROM elements
LEFT JOIN (
    SELECT file_name, element_number, map_from_entries(list((name, value))) AS lead FROM fields GROUP BY ALL
) USING (file_name, element_number)
