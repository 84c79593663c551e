"""Estimate surface soil moisture from radar backscatter and vegetation.

Backscatter in decibels increases roughly linearly with soil moisture, with offsets from the incidence angle and
vegetation, so the model is a linear regression. It is fitted from means and covariances computed in one aggregation,
and applied as a column expression, so scoring every pixel of every scene stays inside Spark's generated code.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, lit, sqrt, when

from vadose.functions.backscatter import REFERENCE_ANGLE
from vadose.functions.geometry import clamp
from vadose.functions.values import MOISTURE_RANGE, finite_or_null
from vadose.storage import qualify_path, read_text, write_text

# Training set size at which the full model and the VV-only model are weighted equally. Examples from the same
# site are correlated, so a few hundred aren't enough to estimate the additional coefficients reliably.
EVEN_TRUST_EXAMPLES = 500
# Round coefficients so that floating-point summation order can't change a prediction.
_DIGITS = 9


def _feature_columns() -> dict[str, Column]:
    return {
        "vv": col("vv"),
        "vh": col("vh"),
        "angle": coalesce(finite_or_null("angle"), lit(REFERENCE_ANGLE)),
        "ndvi": coalesce("ndvi", lit(0.0)),
        "lacks_ndvi": col("ndvi").isNull().cast("double"),
    }


@dataclass(frozen=True)
class RetrievalModel:
    """A linear model over ``vv``, ``vh``, ``angle`` and ``ndvi``, with a VV-only fallback for when VH is null."""

    intercept: float
    weights: dict[str, float]
    vv_intercept: float
    vv_slope: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "RetrievalModel | None":
        """Fit ``soil_moisture`` by least squares, shrunk toward the VV-only model. Return None for empty input."""
        features = _feature_columns()
        count, means, covariances = _moments(
            examples, [*features.values(), col("soil_moisture")]
        )
        if not count:
            return None

        def solve_least_squares(num_used: int) -> np.ndarray:
            weights = (
                np.linalg.pinv(covariances[:num_used, :num_used], rcond=1e-10)
                @ covariances[:num_used, -1]
            )
            return np.pad(weights, (0, len(features) - num_used))

        def get_intercept(weights: np.ndarray) -> float:
            return round(float(means[-1] - weights @ means[:-1]), _DIGITS)

        blend_factor = count / (count + EVEN_TRUST_EXAMPLES)
        vv_weights = solve_least_squares(1).round(_DIGITS)
        weights = (
            blend_factor * solve_least_squares(len(features))
            + (1 - blend_factor) * vv_weights
        ).round(_DIGITS)
        return cls(
            get_intercept(weights),
            dict(zip(features, weights.tolist())),
            get_intercept(vv_weights),
            float(vv_weights[0]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RetrievalModel":
        """Load a model written by ``save``."""
        return cls(**json.loads(read_text(qualify_path(spark, path))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        write_text(qualify_path(spark, path), json.dumps(asdict(self), indent=2))

    def prediction(self) -> Column:
        """Return predicted soil moisture in m^3/m^3, clamped to the valid range, or null if VV is null."""
        terms = (
            self.weights[name] * value for name, value in _feature_columns().items()
        )
        estimate = coalesce(
            sum(terms, lit(self.intercept)),
            self.vv_intercept + self.vv_slope * col("vv"),
        )
        return when(estimate.isNotNull(), clamp(estimate, *MOISTURE_RANGE))


def _moments(
    df: DataFrame, columns: list[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, and the means and covariance matrix of ``columns``."""
    covar_exprs = [
        covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    count, means, upper_triangle = df.agg(
        F.count("*"), array(*map(avg, columns)), array(*covar_exprs)
    ).first()
    covariances = np.empty((len(columns), len(columns)))
    row_idx, col_idx = np.triu_indices(len(columns))
    covariances[row_idx, col_idx] = covariances[col_idx, row_idx] = np.array(
        upper_triangle, float
    )
    return count, np.array(means, float), covariances


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``example_count``, ``rmse`` and ``bias`` of ``predicted`` against ``observed``."""
    error = col("predicted") - col("observed")
    return predictions.agg(
        F.count("*").alias("example_count"),
        sqrt(avg(error**2)).alias("rmse"),
        avg(error).alias("bias"),
    )
