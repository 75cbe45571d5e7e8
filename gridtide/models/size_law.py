"""Log-log regression of a city's consumption on its population and area."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    ln,
    try_divide,
)

from gridtide.analytics.consumption import city_power
from gridtide.functions.numbers import finite_or_null
from gridtide.scratch import materialize

# Below this fraction of unexplained variance, the two predictors are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def expected_power(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Regress log power on log population and log area, and compare each city with its prediction.

    Cities without readings also get a prediction. Predictions are null unless the fit is unique.
    """
    valid_cities = cities.filter((col("population") > 0) & (finite_or_null("area") > 0))
    features = materialize(
        valid_cities.join(city_power(readings), "city_id", "left").select(
            "city_id",
            "power",
            coalesce(col("power") > 0, lit(False)).alias("trained"),
            ln("population").alias("log_population"),
            ln("area").alias("log_area"),
        )
    )
    log_prediction = _fit_least_squares(
        features.filter("trained"), ["log_population", "log_area"], ln("power")
    )
    return features.select(
        "city_id",
        "power",
        "trained",
        exp(log_prediction).alias("expected_power"),
        try_divide("power", exp(log_prediction)).alias("ratio"),
    )


def _fit_least_squares(df: DataFrame, predictors: list[str], target: Column) -> Column:
    """Fit OLS from centred moments computed in one pass and return the prediction expression."""
    variables = [*predictors, target]
    count, means, moments = df.agg(
        F.count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(a, b) for b in variables)) for a in predictors)),
    ).first()
    null_prediction = lit(None).cast("double")
    if count <= len(predictors):
        return null_prediction
    covariance, target_covariance = np.hsplit(np.array(moments), [len(predictors)])
    if (
        not np.linalg.det(covariance)
        > _COLLINEARITY_TOLERANCE * covariance.diagonal().prod()
    ):
        return null_prediction
    slopes = np.linalg.solve(covariance, target_covariance).ravel().tolist()
    *predictor_means, target_mean = means
    return target_mean + sum(
        slope * (col(name) - mean)
        for name, slope, mean in zip(predictors, slopes, predictor_means, strict=True)
    )
