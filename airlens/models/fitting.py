"""Shared training helpers that fit a ``PipelineModel`` from named SQL features and a prior."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Prior:
    """A regularising prior whose influence shrinks as the training data grows.

    ``label`` and ``weight`` define a pseudo-observation with all features at 0. ``stiffness`` is
    the strength of the L2 (ridge) penalty that shrinks the coefficients towards 0.
    """

    label: float
    weight: float
    stiffness: float


def fit(
    examples: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    prior: Prior,
    offset: str = "0D",
) -> PipelineModel:
    """Fit an estimator on a possibly empty DataFrame with ``label`` and ``weight`` columns.

    ``features`` and ``offset`` (a fixed term in the prediction) are SQL expressions. The returned
    pipeline evaluates them at transform time.
    """
    inputs = {**features, "offset": offset}
    columns = ", ".join(f"{sql} AS `{name}`" for name, sql in inputs.items())
    sql_transformer = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    prior_row = dict.fromkeys(inputs, 0.0) | {
        "label": prior.label,
        "weight": prior.weight,
    }
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        *map(lit, prior_row.values())
    )
    training_df = sql_transformer.transform(examples).select(*prior_row).union(prior_df)
    (total_weight,) = training_df.agg(F.sum("weight")).first()
    # A minimum penalty keeps the fit solvable with collinear features, regardless of data size.
    reg_param = prior.stiffness / total_weight + 1e-9
    params = {estimator.weightCol: "weight", estimator.regParam: reg_param}
    return PipelineModel(
        [
            sql_transformer,
            assembler,
            estimator.fit(assembler.transform(training_df), params),
        ]
    )
