"""Fit linear models on features defined as SQL expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from filinglake.functions.expressions import aliased_exprs, literal

# Just enough L2 regularization to keep the normal equations solvable with collinear features.
RIDGE = 1e-6


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add the `features` vector column, imputing null features as zero."""
    feature_exprs = {f"_{name}": _null_to_zero(expr) for name, expr in features.items()}
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(
        df.selectExpr("*", *aliased_exprs(**feature_exprs))
    ).drop(*feature_exprs)


def fit_linear_regression(
    train_df: DataFrame, features: Mapping[str, str], target: str
) -> str:
    """Fit `target` by least squares on a non-empty `train_df` and return the predictor as SQL."""
    features_df = with_features(
        train_df.selectExpr("*", f"{target} AS label"), features
    )
    return linear_predictor_sql(
        LinearRegression(solver="normal", regParam=RIDGE).fit(features_df), features
    )


def linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: Mapping[str, str]
) -> str:
    """Return the model's linear predictor as SQL, so scoring does not need feature vectors."""
    terms = [
        f"{literal(weight)} * {_null_to_zero(expr)}"
        for weight, expr in zip(
            model.coefficients.toArray().tolist(), features.values()
        )
    ]
    return f"({' + '.join([literal(model.intercept), *terms])})"


def _null_to_zero(expr: str) -> str:
    return f"coalesce(DOUBLE({expr}), 0D)"
