-- The stored items, each with the names of its attributes that are not null.
SELECT *, list_sort(list_filter(
    json_keys(to_json(item)), lambda name: json_type(to_json(item), name) <> 'NULL')) AS attributes
FROM serving_items item
