SELECT 'top_origins' AS analysis, origin, NULL::TEXT AS product_name, NULL::TEXT AS grade, count::DOUBLE AS value
FROM ${top_origins}
UNION ALL
SELECT 'grades_by_origin', origin, product_name, environmental_grade, NULL FROM ${environmental_grades_by_origin}
UNION ALL
SELECT 'origin_grade_counts', origin, NULL, environmental_grade, count FROM ${origin_grade_counts}
UNION ALL
SELECT 'top_scores', NULL, product_name, NULL, environmental_score FROM ${top_environmental_scores}
UNION ALL
SELECT 'meat_fish_carbon', NULL, product_name, NULL, carbon_footprint_from_meat_or_fish_100g
FROM ${meat_fish_carbon_ranking}
