"""Linear algebra over columns and single-pass least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from larder.functions.sql import array_of, identifier, double_literal

# Predictors whose correlation matrix has an eigenvalue below this are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> str:
    """Build the SQL expression for a constant plus a weighted sum of columns."""
    terms = (
        f"{double_literal(weight)} * {identifier(column)}"
        for column, weight in zip(columns, weights, strict=True)
    )
    return " + ".join([double_literal(constant), *terms])


@dataclass(frozen=True)
class LeastSquaresFit:
    """A linear fit over `rows` rows. Other fields are `None` if the fit is not unique or the response is constant."""

    rows: int
    intercept: float | None = None
    coefficients: tuple[float, ...] | None = None
    r_squared: float | None = None


def least_squares(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> LeastSquaresFit:
    """Regress `response` on `predictors` and an intercept by ordinary least squares, skipping rows with nulls.

    MLlib would silently pick one of many solutions for collinear predictors; the covariance matrix detects that case.
    """
    names = [identifier(column) for column in (*predictors, response)]
    complete_cases = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in names))
    n_rows, all_non_constant, means, covariance = complete_cases.selectExpr(
        "count(*)",
        " AND ".join(f"min({name}) < max({name})" for name in names),
        array_of(f"avg({name})" for name in names),
        array_of(
            array_of(f"covar_pop({min(x, y)}, {max(x, y)})" for y in names)
            for x in names
        ),
    ).first()
    if not all_non_constant:
        return LeastSquaresFit(n_rows)

    stddevs = np.sqrt(np.diag(covariance))
    correlation = np.array(covariance) / np.outer(stddevs, stddevs)
    predictor_corr = correlation[:-1, :-1]
    response_corr = correlation[:-1, -1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(predictor_corr)[0] < _COLLINEARITY_TOLERANCE
    ):
        return LeastSquaresFit(n_rows)

    standardised_coefficients = np.linalg.solve(predictor_corr, response_corr)
    coefficients = standardised_coefficients * stddevs[-1] / stddevs[:-1]
    return LeastSquaresFit(
        n_rows,
        intercept=float(means[-1] - coefficients @ means[:-1]),
        coefficients=tuple(coefficients.tolist()),
        r_squared=min(1.0, float(standardised_coefficients @ response_corr)),
    )
