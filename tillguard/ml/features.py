"""Pipeline stages that build the feature table."""

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from tillguard.features.feature_table import FeatureModel
from tillguard.ml.stages import Configured, Fitted


class FeatureBuilderModel(Fitted):
    """Computes the columns in ``feature_names`` and materializes the result for reuse by downstream stages."""

    state_type = FeatureModel

    def __init__(self, state: FeatureModel | None = None):
        super().__init__(state)
        # A pipeline transforms the same DataFrame it just fitted on, so reuse the features computed during the fit.
        self.fitted_on: DataFrame | None = None
        self.derived: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.derived if dataset is self.fitted_on else self.state.transform(dataset)
        )


class FeatureBuilder(Estimator, Configured):
    """Fits medians, scales, category levels, components, clusters and neighbours on data with the training schema."""

    fitWhere = Param(
        Params._dummy(),
        "fitWhere",
        "SQL condition for the rows to learn from; the others only count as traffic",
        TypeConverters.toString,
    )
    defaults = {"fitWhere": "true"}

    def _fit(self, dataset: DataFrame) -> FeatureBuilderModel:
        model = FeatureBuilderModel()
        model.state, model.derived = FeatureModel.fit_transform(
            dataset, self.getOrDefault(self.fitWhere)
        )
        model.fitted_on = dataset
        return model
