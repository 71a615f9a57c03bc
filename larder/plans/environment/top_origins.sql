SELECT origins_tags AS origin, count(*) AS count
FROM origins
WHERE origins_tags IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, origin
LIMIT 10
