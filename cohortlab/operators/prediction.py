"""Predict the latest season from all earlier ones, with models that Spark fits on tables."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = "_figures"
#: Rows to learn from in one task, on average. As vectors they take far more room than in their files.
TASK_ROWS = 300_000


def with_figures(df: DataFrame, figures: list[Column]) -> DataFrame:
    """``df`` with all ``figures`` in one vector, where a missing one is 0 and marked as missing."""
    names, columns = [], {}
    for i, figure in enumerate(figures):
        value = F.nanvl(figure.cast("double"), F.lit(None).cast("double"))
        columns |= {f"_x{i}": F.coalesce(value, F.lit(0.0)), f"_m{i}": value.isNull().cast("double")}
        names += [f"_x{i}", f"_m{i}"]
    return VectorAssembler(inputCols=names, outputCol=FIGURES).transform(df.withColumns(columns)).drop(*names)


def predict_latest(rows: DataFrame, season: str, estimator: Estimator, path: str) -> tuple[DataFrame, Model] | None:
    """Rows of the latest ``season`` with the predictions of a model fitted to all earlier ones, and the model.

    The model is saved at ``path``. Without earlier seasons there is nothing to
    learn from, and None is returned.
    """
    first, last, count = rows.agg(F.min(season), F.max(season), F.count("*")).first()
    if first == last:
        return None
    earlier = rows.where(F.col(season) < last)
    if count > TASK_ROWS:
        earlier = earlier.repartition(max(count // TASK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism))
    model = estimator.fit(earlier)
    model.write().save(path)
    # A fitted model keeps a summary, which holds the session and can't always be sent to tasks; the saved one has none.
    model = type(model).load(path)
    return model.transform(rows.where(F.col(season) == last)), model
