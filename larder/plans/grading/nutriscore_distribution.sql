SELECT nutriscore_grade, count(*) AS count
FROM nutritional_infos
WHERE nutriscore_grade IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, nutriscore_grade
