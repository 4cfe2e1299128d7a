"""Success rate prediction using logistic regression on aggregated trial counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from adtally.models.features import save_and_reload, build_training_set

_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class RateModel:
    """A fitted rate model. Falls back to ``base_rate`` unless the training data has both successes and failures."""

    base_rate: float
    regression: PipelineModel | None

    @classmethod
    def fit(
        cls, counts: DataFrame, feature_cols: Sequence[str], effect_sd: float
    ) -> "RateModel":
        """Fit a model on rows containing the feature columns, ``trials`` and ``successes``.

        ``effect_sd`` is the prior standard deviation of a feature's effect on the log odds. The prior
        shrinks rare feature values toward the average and has less influence as their sample size grows.
        """
        counts, encoder, totals = build_training_set(
            counts, feature_cols, trials=F.sum("trials"), successes=F.sum("successes")
        )
        trials = totals["trials"] or 0
        successes = totals["successes"] or 0
        base_rate = (successes + 0.5) / (trials + 1)
        if not 0 < successes < trials:
            return cls(base_rate, None)
        outcomes_expr = (
            "stack(2, 1.0D, successes, 0.0D, trials - successes) AS (label, weight)"
        )
        examples = counts.selectExpr("features", outcomes_expr).filter("weight > 0")
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (effect_sd**2 * trials),
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        return cls(
            base_rate,
            PipelineModel(
                [encoder, save_and_reload(counts.sparkSession, estimator.fit(examples))]
            ),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate, strictly between 0 and 1, as ``output_col``."""
        if self.regression is None:
            return df.withColumn(output_col, lit(self.base_rate))
        rate = vector_to_array(col("probability"))[1]
        clamped = least(
            greatest(rate, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
        )
        return self.regression.transform(df).select(
            *df.columns, clamped.alias(output_col)
        )
