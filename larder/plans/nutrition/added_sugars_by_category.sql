SELECT category, added_sugars_100g AS added_sugars FROM ${categorised_amounts} WHERE added_sugars_100g IS NOT NULL
