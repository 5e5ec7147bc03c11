-- The fields of every file element, sorted by JSON type into texts, numbers and whole numbers.
SELECT
    file_name, element_number,
    map_from_entries([(f.key, f.value ->> '$') FOR f IN map_entries(lead) IF json_type(f.value) = 'VARCHAR']) AS texts,
    map_from_entries([
        (f.key, try_cast(f.value::VARCHAR AS DOUBLE)) FOR f IN map_entries(lead)
        IF json_type(f.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ]) AS numbers,
    map_from_entries([
        (f.key, try_cast(f.value::VARCHAR AS BIGINT)) FOR f IN map_entries(lead)
        IF json_type(f.value) IN ('BIGINT', 'UBIGINT')
    ]) AS integers
FROM (${lead_file_elements})
