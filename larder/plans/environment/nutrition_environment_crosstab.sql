SELECT
    nutriscore_grade,
    environmental_score_grade AS environmental_grade,
    count(*) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY nutriscore_grade) AS share
FROM product_infos JOIN nutritional_infos USING (id) JOIN environmental_infos USING (id)
GROUP BY nutriscore_grade, environmental_score_grade
