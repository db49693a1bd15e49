"""Ridge regression over a bounded number of features."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame


def fit_ridge(examples: DataFrame, l2_penalty: float) -> tuple[float, list[float]]:
    """Regress ``label`` on ``features`` with sample weights ``n`` and return the intercept and coefficients.

    The normal equations are aggregated over the examples and solved directly, so no iteration is needed.
    """
    model = LinearRegression(solver="normal", regParam=l2_penalty, weightCol="n").fit(
        examples
    )
    return model.intercept, model.coefficients.toArray().tolist()
