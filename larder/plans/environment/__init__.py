"""Environmental analyses of a stored catalog."""

from larder.plans.environment.footprints import (
    environment_by_category,
    meat_fish_carbon_comparison,
    meat_fish_carbon_ranking,
    top_environmental_scores,
)
from larder.plans.environment.health import (
    healthy_sustainable_picks,
    nutrition_environment_crosstab,
)
from larder.plans.environment.origins import (
    environmental_grades_by_origin,
    origin_adjusted_scores,
    origin_grade_counts,
    top_origins,
)
from larder.plans.environment.study import environment_study

__all__ = [
    "environment_by_category",
    "environment_study",
    "environmental_grades_by_origin",
    "healthy_sustainable_picks",
    "meat_fish_carbon_comparison",
    "meat_fish_carbon_ranking",
    "nutrition_environment_crosstab",
    "origin_adjusted_scores",
    "origin_grade_counts",
    "top_environmental_scores",
    "top_origins",
]
