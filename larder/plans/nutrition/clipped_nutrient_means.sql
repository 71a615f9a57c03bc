-- A pass that discards nothing leaves nothing for later passes to discard, so all ten can simply be run.
WITH RECURSIVE survivors AS (
    SELECT DISTINCT 0 AS pass, category, id, energy_kcal_100g AS amount
    FROM ${categorised_amounts}
    WHERE category IS NOT NULL AND energy_kcal_100g IS NOT NULL
    UNION ALL
    SELECT pass + 1, category, id, amount
    FROM survivors
    WHERE pass < 10
    WINDOW peers AS (PARTITION BY category)
    QUALIFY abs(amount - avg(amount) OVER peers) <= 3 * coalesce(stddev_samp(amount) OVER peers, 0) + 0.000001
)
SELECT
    category, max(size) AS products, min(size) AS kept, (count(DISTINCT size) - 1)::INTEGER AS rounds,
    arg_min(mean, pass) AS raw_mean, arg_max(mean, pass) AS clipped_mean
FROM (SELECT category, pass, count(*) AS size, avg(amount) AS mean FROM survivors GROUP BY ALL)
GROUP BY category
