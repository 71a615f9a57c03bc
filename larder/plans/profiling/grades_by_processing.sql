SELECT
    nova_group,
    nutriscore_grade,
    count(*) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY nova_group) AS share
FROM ${load_score_tables}
WHERE nova_group IS NOT NULL AND nutriscore_grade IS NOT NULL
GROUP BY nova_group, nutriscore_grade
