"""Ridge regression with the L2 penalty scaled as in the textbook formula."""

import warnings

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 1000


def fit_ridge(
    train_df: DataFrame, label: str, penalty: float, tolerance: float = 1e-6
) -> LinearRegressionModel:
    """Minimize the sum of squared errors plus ``penalty`` times the squared ``features`` weights.

    The intercept is not penalized. MLlib averages the errors and scales them by the label's
    standard deviation, so the penalty is rescaled to match. Warns if the solver does not converge
    to ``tolerance`` within ``MAX_ITERATIONS``.
    """
    num_rows, label_std = train_df.agg(F.count("*"), F.stddev_pop(label)).first()
    regression = LinearRegression(
        labelCol=label,
        regParam=penalty * label_std / num_rows,
        standardization=False,
        tol=tolerance,
    )
    model = regression.setMaxIter(MAX_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the fit of {label} has not converged", RuntimeWarning, stacklevel=2
        )
    return model
