WITH cells AS ${dump_values}
SELECT *
FROM (SELECT id, clean AS code FROM cells WHERE column_name = 'code')
JOIN (SELECT id, clean AS labels_tags FROM cells WHERE column_name = 'labels_tags') USING (id)
JOIN (SELECT id, clean AS stores FROM cells WHERE column_name = 'stores') USING (id)
JOIN (SELECT id, clean AS no_nutrition_data FROM cells WHERE column_name = 'no_nutrition_data') USING (id)
