"""Logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.session import materialise

# Feature hashing bounds the model size regardless of feature cardinality.
HASHED_FEATURES = 2**14
L2_PENALTY = 0.01
# Precise enough for ranking, while masking floating-point noise from partition summation order.
PROBABILITY_DECIMALS = 6


def fit_and_score(
    training: DataFrame,
    scoring: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``training`` and add the probability that ``label_col`` is true to ``scoring``.

    Identical training rows are first aggregated into one weighted row, so the cost of an optimiser
    iteration scales with the number of feature combinations rather than rows. If either class is
    missing from the training data, no model is fitted and every row gets the Laplace-smoothed
    positive rate.
    """
    weighted_examples = materialise(
        training.groupBy(*feature_cols, col(label_col).cast("double").alias("_label"))
        .agg(count("*").alias("_weight"))
        .sortWithinPartitions(*feature_cols, "_label")
    )
    row_count, positive_count = weighted_examples.agg(
        null_to_zero(F.sum("_weight")),
        null_to_zero(F.sum(col("_weight") * col("_label"))),
    ).first()
    if positive_count in (0, row_count):
        return scoring.withColumn(
            output_col, lit((positive_count + 1) / (row_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="_features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        regParam=L2_PENALTY,
    )
    scored = regression.fit(hasher.transform(weighted_examples)).transform(
        hasher.transform(scoring)
    )
    probability = F.round(vector_to_array("probability")[1], PROBABILITY_DECIMALS)
    return scored.select(*scoring.columns, probability.alias(output_col))
