SELECT brand, sign(total) * ((abs(total) + amounts * 50000000) // (amounts * 100000000)) / 100 AS avg_sugars
FROM ${low_sugar_brands}
ORDER BY avg_sugars DESC, brand NULLS LAST
LIMIT 20
