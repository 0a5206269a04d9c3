"""The four regression model families: their search grids, tuned hyperparameters and MLlib estimators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model, regression

from offblock.models.features import VECTOR_COL
from offblock.operators.splitting import SEED
from offblock.schema import LABEL

Params = dict[str, float]

_MLLIB_NAMES = {
    "penalty": "regParam",
    "l1_share": "elasticNetParam",
    "max_depth": "maxDepth",
    "n_trees": "numTrees",
    "max_bins": "maxBins",
}


@dataclass(frozen=True)
class Family:
    """A model family and its hyperparameters.

    ``grid`` lists the values to search, and ``tuned`` holds the defaults to use without a search.
    ``fixed`` holds the MLlib parameters shared by all grid points.
    """

    name: str
    estimator_class: type[Estimator]
    model_class: type[Model]
    grid: Mapping[str, Sequence[float]]
    tuned: Params
    fixed: Mapping[str, Any]

    @property
    def grows_trees(self) -> bool:
        return "max_depth" in self.tuned

    def grid_points(self) -> list[Params]:
        """Return every hyperparameter combination in the grid, in ascending order."""
        return [
            dict(zip(self.grid, values))
            for values in product(*map(sorted, self.grid.values()))
        ]

    def usable(self, params: Params, n_levels: int) -> Params:
        """Return the effective hyperparameters. MLlib's trees require ``max_bins`` to be at least ``n_levels``."""
        return (
            params | {"max_bins": max(params["max_bins"], n_levels)}
            if self.grows_trees
            else params
        )

    def estimator(self, params: Params, seed: int = SEED) -> Estimator:
        mllib_params = {_MLLIB_NAMES[name]: value for name, value in params.items()}
        if self.grows_trees:
            mllib_params["seed"] = seed
        return self.estimator_class(
            featuresCol=VECTOR_COL, labelCol=LABEL, **self.fixed, **mllib_params
        )


LINEAR = Family(
    "linear",
    regression.LinearRegression,
    regression.LinearRegressionModel,
    grid={"penalty": (0.01, 0.1, 1.0), "l1_share": (0.0, 0.5, 1.0)},
    tuned={"penalty": 0.01, "l1_share": 0.0},
    fixed={"tol": 1e-12, "maxIter": 1_000},
)
DECISION_TREE = Family(
    "decision_tree",
    regression.DecisionTreeRegressor,
    regression.DecisionTreeRegressionModel,
    grid={"max_depth": (3, 5, 10), "max_bins": (300, 400)},
    tuned={"max_depth": 10, "max_bins": 300},
    fixed={},
)
GRADIENT_BOOSTING = Family(
    "gradient_boosting",
    regression.GBTRegressor,
    regression.GBTRegressionModel,
    grid={"max_depth": (3, 5, 7), "max_bins": (300, 400)},
    tuned={"max_depth": 7, "max_bins": 400},
    # Trees trained since the last checkpoint are serialized with every task, so checkpoint frequently.
    fixed={
        "maxIter": 20,
        "stepSize": 0.1,
        "lossType": "squared",
        "checkpointInterval": 3,
    },
)
RANDOM_FOREST = Family(
    "random_forest",
    regression.RandomForestRegressor,
    regression.RandomForestRegressionModel,
    grid={"max_depth": (3, 5, 10), "n_trees": (50, 100, 200), "max_bins": (300, 400)},
    tuned={"max_depth": 10, "n_trees": 20, "max_bins": 400},
    # Caching each row's node IDs avoids sending the partial trees to the tasks at every level.
    # With only ten levels, the lineage is too short to be worth checkpointing.
    fixed={
        "bootstrap": True,
        "featureSubsetStrategy": "onethird",
        "cacheNodeIds": True,
        "checkpointInterval": 20,
    },
)

# Listed in tie-breaking order.
FAMILIES = (LINEAR, DECISION_TREE, GRADIENT_BOOSTING, RANDOM_FOREST)
FAMILIES_BY_NAME = {family.name: family for family in FAMILIES}
