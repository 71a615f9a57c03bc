SELECT
    id,
    any_value(as_integer) FILTER (column_name = 'nova_group') AS nova_group,
    any_value(clean) FILTER (column_name = 'pnns_groups_1') AS pnns_groups_1,
    any_value(clean) FILTER (column_name = 'pnns_groups_2') AS pnns_groups_2,
    any_value(clean) FILTER (column_name = 'environmental_score_grade') AS environmental_score_grade,
    any_value(as_number) FILTER (column_name = 'environmental_score_score') AS environmental_score_score,
    any_value(as_number) FILTER (column_name = 'carbon_footprint_100g') AS carbon_footprint_100g,
    any_value(as_number) FILTER (column_name = 'carbon_footprint_from_meat_or_fish_100g')
        AS carbon_footprint_from_meat_or_fish_100g,
    any_value(clean) FILTER (column_name = 'nutriscore_grade') AS nutriscore_grade,
    any_value(as_number) FILTER (column_name = 'nutriscore_score') AS nutriscore_score
FROM ${dump_values}
GROUP BY id
