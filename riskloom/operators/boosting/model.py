"""Prediction and persistence for fitted boosted tree models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.vectors import to_list_array
from riskloom.operators.boosting.dataset import FeatureBins, FeatureColumns
from riskloom.operators.boosting.trees import LeafRouter, Tree, margin_to_probability
from riskloom.session import ship_package
from riskloom.sources import folders


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model consisting of a base margin and an additive ensemble of trees."""

    features: FeatureColumns
    bins: FeatureBins
    base: int
    trees: tuple[Tree, ...]

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature, including unused features."""
        counts = Counter(rule[0] for tree in self.trees for _, rule in tree.splits)
        return {name: counts[idx] for idx, name in enumerate(self.features.names)}


def predict_probabilities(
    spark: SparkSession, models: Sequence[BoostedModel]
) -> Column:
    """Return an array column of each model's positive-class probability, binning each row once."""
    first_model = models[0]
    if any(
        (model.features, model.bins) != (first_model.features, first_model.bins)
        for model in models
    ):
        raise ValueError(
            "models that score together must come from the same training set"
        )
    ship_package(spark)

    @F.arrow_udf("array<double>")
    def boosted_probabilities(vectors: pa.Array) -> pa.Array:
        router = LeafRouter(first_model.bins.encode(vectors))
        margins = np.array(
            [model.base + router.margins(model.trees) for model in models]
        )
        return to_list_array(
            margin_to_probability(margins).T.ravel(), np.full(len(vectors), len(models))
        )

    return boosted_probabilities(first_model.features.column())


def predict(df: DataFrame, models: Sequence[BoostedModel]) -> DataFrame:
    """Add each model's probability as ``pred_1``, ``pred_2``, ... and their mean as ``pred``."""
    pred_exprs = [f"_each[{idx}]" for idx in range(len(models))]
    return (
        df.withColumn("_each", predict_probabilities(df.sparkSession, models))
        .withColumns(
            {f"pred_{idx}": F.expr(expr) for idx, expr in enumerate(pred_exprs, 1)}
        )
        .withColumn("pred", F.expr(f"({' + '.join(pred_exprs)}) / {len(models)}"))
        .drop("_each")
    )


def save_models(spark: SparkSession, models: Sequence[BoostedModel], path: str) -> None:
    """Save models, including their feature lists and bins, to a single JSON file."""
    folders.write_json(spark, path, [asdict(model) for model in models])


def load_models(spark: SparkSession, path: str) -> list[BoostedModel]:
    """Load models from ``path``. Raises ``FileNotFoundError`` if they are missing or incomplete."""
    documents = folders.read_json(spark, path)
    if documents is None:
        raise FileNotFoundError(f"no complete models at {path}")

    def to_tuples(value):
        return tuple(map(to_tuples, value)) if isinstance(value, list) else value

    return [
        BoostedModel(
            FeatureColumns(
                to_tuples(document["features"]["names"]), document["features"]["vector"]
            ),
            FeatureBins(to_tuples(document["bins"]["edges"])),
            document["base"],
            tuple(Tree(*tree) for tree in to_tuples(document["trees"])),
        )
        for document in documents
    ]
