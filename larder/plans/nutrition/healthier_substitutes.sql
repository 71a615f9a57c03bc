WITH members AS (
    SELECT DISTINCT id, categories_tags AS category, nutriscore_grade,
        [fat_100g, carbohydrates_100g, proteins_100g] AS amounts
    FROM categories JOIN product_infos USING (id) JOIN nutritional_infos USING (id) JOIN nutritional_values USING (id)
    WHERE categories_tags <> '' AND nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')
        AND fat_100g BETWEEN 0 AND 100 AND carbohydrates_100g BETWEEN 0 AND 100 AND proteins_100g BETWEEN 0 AND 100
), seekers AS (
    SELECT *
    FROM members JOIN (SELECT category, count(*) AS size, min(nutriscore_grade) AS best FROM members GROUP BY ALL)
        USING (category)
    WHERE best < nutriscore_grade
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY size, category)
), nearest AS (
    SELECT seeker.id, seeker.nutriscore_grade, category, offer.id AS substitute_id,
        offer.nutriscore_grade AS substitute_grade, list_distance(seeker.amounts, offer.amounts) AS distance
    FROM seekers AS seeker JOIN members AS offer USING (category)
    WHERE offer.nutriscore_grade < seeker.nutriscore_grade
    QUALIFY distance <= min(distance) OVER (PARTITION BY seeker.id) + 0.000001
)
SELECT * FROM nearest QUALIFY substitute_id = min(substitute_id) OVER (PARTITION BY id)
