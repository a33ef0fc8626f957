"""AUPRC as a metric for Spark's tuning tools."""

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from tillguard.evaluation.curves import average_precision
from tillguard.ml.stages import Configured


class AveragePrecisionEvaluator(Evaluator, Configured):
    """Computes the exact step-wise AUPRC of ``score`` against ``label``, or 0 if there are no fraud cases.

    MLlib's built-in metric bins the scores and interpolates, which overestimates performance when fraud is rare.
    """

    def _evaluate(self, dataset: DataFrame) -> float:
        return average_precision(dataset).first().auprc or 0.0
