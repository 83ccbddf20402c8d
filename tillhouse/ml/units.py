"""A global model of next-day unit sales across all products.

Linear regression is used for two reasons. It fits in a single distributed pass, regardless of the number
of products and days. It also generalises from products that sell once a month to one that accounts for a
tenth of all sales, whereas a tree model would bin that best seller with much lower-volume products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ml.evaluation import PREDICTION_COL
from tillhouse.plans.demand import UNIT_LAGS, UNITS_COL

# Weekday and seasonal effects are multiplicative, not additive: they scale a product's moving average.
_TERMS = {
    **{
        f"level_on_day_{day}": f"IF(num_dia_semana = {day}, media_movel_7, 0D)"
        for day in range(1, 8)
    },
    **{
        f"level_by_{trig_func}": f"media_movel_7 * {trig_func}(mes * pi() / 6)"
        for trig_func in ("sin", "cos")
    },
}
# A minimal ridge penalty keeps the normal equations solvable when a short history makes features collinear.
_RIDGE_PENALTY = 1e-6


def fit(features: DataFrame) -> PipelineModel | None:
    """Train a daily unit sales model on lag, moving average and calendar features. Return None for empty input."""
    if features.isEmpty():
        return None
    terms = ", ".join(f"{expression} AS {name}" for name, expression in _TERMS.items())
    stages = [
        # The variance of a count grows with its mean; weighting keeps a few high-volume products from dominating the fit.
        SQLTransformer(
            statement=f"SELECT *, {terms}, 1 / (1 + media_movel_7) AS weight FROM __THIS__"
        ),
        VectorAssembler(inputCols=[*UNIT_LAGS, *_TERMS], outputCol="features"),
        LinearRegression(
            labelCol=UNITS_COL,
            predictionCol=PREDICTION_COL,
            weightCol="weight",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add the ``previsao`` prediction column, clipped at zero. Return an empty DataFrame if the model is None."""
    if model is None:
        return features.limit(0).withColumn(PREDICTION_COL, F.lit(None).cast("double"))
    return model.transform(features).select(
        *features.columns, F.greatest(PREDICTION_COL, F.lit(0.0)).alias(PREDICTION_COL)
    )
