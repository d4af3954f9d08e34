"""Train and apply an MLlib generalised linear model using a time-based split."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tierflow.functions.sql import timestamp_ntz_literal
from tierflow.sources.scratch import StagingTable


@dataclass(frozen=True)
class LinearModel:
    """A model specification whose label and features are SQL expressions over an input row.

    `numbers` are numeric features, with nulls imputed as 0. `categories` are hashed into `buckets` features, so
    there is no vocabulary to build or broadcast, the model size is fixed, and least squares takes one pass.
    `shrinkage` is divided by the training row count to get the L2 penalty, so regularisation weakens as data grows.
    """

    label: str
    family: Literal["gaussian", "binomial"]
    numbers: Sequence[str]
    categories: Sequence[str]
    buckets: int
    shrinkage: float

    def predict_later(
        self, examples: DataFrame, time_col: str, cutoff: date, keep: Sequence[str]
    ) -> DataFrame:
        """Train on rows with `time_col` before `cutoff`; return the `keep` columns and `prediction` for later rows.

        No data from later rows leaks into training. Returns an empty DataFrame if there are no training rows.
        """
        numeric_features = {
            f"number_{i}": f"coalesce(double({expr}), 0)"
            for i, expr in enumerate(self.numbers)
        }
        categorical_features = {
            f"category_{i}": f"string({expr})" for i, expr in enumerate(self.categories)
        }
        columns = {
            "known": f"{time_col} < {timestamp_ntz_literal(cutoff)}",
            "label": f"double({self.label})",
            **numeric_features,
            **categorical_features,
        }
        features, stats = StagingTable("examples").save(
            examples.selectExpr(
                *keep, *[f"{expr} AS {name}" for name, expr in columns.items()]
            ),
            training="count_if(known)",
        )
        if not stats["training"]:
            return features.selectExpr(*keep, "double(NULL) AS prediction").limit(0)

        hasher = FeatureHasher(
            numFeatures=self.buckets,
            inputCols=list(categorical_features),
            outputCol="hashed",
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_features, "hashed"], outputCol="features"
        )
        vectors = assembler.transform(hasher.transform(features))
        reg_param = self.shrinkage / stats["training"]
        estimator = GeneralizedLinearRegression(
            family=self.family, regParam=reg_param, maxIter=15, tol=1e-2
        )
        return (
            estimator.fit(vectors.where("known"))
            .transform(vectors.where("NOT known"))
            .select(*keep, "prediction")
        )
