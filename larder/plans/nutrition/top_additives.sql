SELECT additives_tags, count(*) AS count
FROM additives
WHERE additives_tags IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, additives_tags
LIMIT 10
