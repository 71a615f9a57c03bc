SELECT origins_tags AS origin, product_name, environmental_score_grade AS environmental_grade
FROM origins JOIN product_infos USING (id) JOIN environmental_infos USING (id)
WHERE origins_tags IN ('en:france', 'en:italy', 'en:european-union')
ORDER BY origin, environmental_grade NULLS LAST
