SELECT origin, environmental_grade, count(*) AS count
FROM ${environmental_grades_by_origin}
WHERE environmental_grade IS NOT NULL
GROUP BY ALL
