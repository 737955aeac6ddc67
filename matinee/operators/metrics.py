"""Error metrics for rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, prediction_col: str, label_col: str, by: list[str], count_col: str
) -> DataFrame:
    """Compute each group's row count, plus ``mse``, ``rmse`` and ``mae`` over the rows that have a prediction."""
    errors_df = df.selectExpr(*by, f"{prediction_col} - {label_col} AS error")
    return errors_df.groupBy(*by).agg(
        F.expr(f"count(*) AS {count_col}"),
        F.expr("avg(error * error) AS mse"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("avg(abs(error)) AS mae"),
    )
