"""Nutrition analyses of a stored catalog."""

from larder.plans.nutrition.brands import (
    brand_nutriscores,
    brands_under_sugar_cap,
    low_sugar_brand_grades,
)
from larder.plans.nutrition.categories import (
    added_sugar_distribution,
    added_sugars_by_category,
    approx_category_medians,
    clipped_nutrient_means,
    dump_to_category_macronutrients,
    macronutrients_by_category,
    mineral_sources_by_category,
    nutrient_rich_products,
)
from larder.plans.nutrition.countries import (
    country_sugar_sample,
    mean_sugar_by_country,
    sugar_by_country_and_category,
)
from larder.plans.nutrition.ingredients import (
    approx_frequent_ingredients,
    ingredient_pairs,
    top_additives,
    top_additives_by_category,
    top_ingredients,
)
from larder.plans.nutrition.nutrients import (
    energy_regression,
    missing_nutrient_counts,
    nutrient_correlation_matrix,
    nutrient_distributions,
    nutrient_profile_clusters,
    pairwise_nutrient_correlations,
)
from larder.plans.nutrition.study import nutrition_study
from larder.plans.nutrition.substitutes import healthier_substitutes

__all__ = [
    "added_sugar_distribution",
    "added_sugars_by_category",
    "approx_category_medians",
    "approx_frequent_ingredients",
    "brand_nutriscores",
    "brands_under_sugar_cap",
    "clipped_nutrient_means",
    "country_sugar_sample",
    "dump_to_category_macronutrients",
    "energy_regression",
    "healthier_substitutes",
    "ingredient_pairs",
    "low_sugar_brand_grades",
    "macronutrients_by_category",
    "mean_sugar_by_country",
    "mineral_sources_by_category",
    "missing_nutrient_counts",
    "nutrient_correlation_matrix",
    "nutrient_distributions",
    "nutrient_profile_clusters",
    "nutrient_rich_products",
    "nutrition_study",
    "pairwise_nutrient_correlations",
    "sugar_by_country_and_category",
    "top_additives",
    "top_additives_by_category",
    "top_ingredients",
]
