"""Logistic regression on categorical features encoded as strings, such as ``plant=K10``.

The model is saved as a human-readable table with one ``weight`` per feature (the ``trait`` column).
A sample's log-odds are the sum of its feature weights, so null or unseen values need no special
handling.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline import filesystem
from gateline.operators.lookup import join_low_cardinality, may_broadcast
from gateline.sinks.drafts import replacing
from gateline.sources.literals import literal_table
from gateline.workspace import materialize

# Bias feature present in every sample; its weight is the intercept.
BASE = "base"
# Effectively unlimited, for Spark ML parameters that require an upper bound.
_ALL = 2**31 - 1
# Training converges when the gradient or the likelihood gain falls below this fraction of the loss.
_TOLERANCE = 1e-3
# Decimals sum exactly, and rounding to three places hides numerical noise from parallel training.
_WEIGHT = "decimal(9, 3)"


def trait(name: str, *values: Column | str) -> Column:
    """Build the feature string ``name=value``, or just ``name`` if the value is null."""
    return F.concat_ws("=", F.lit(name), *values)


def threshold_features(
    name: Column, value_col: str, thresholds: Sequence[float]
) -> list[Column]:
    """Build one feature per threshold that ``value_col`` reaches (thermometer encoding).

    Similar values therefore share most of their features.
    """
    return [
        F.when(F.col(value_col) >= threshold, F.concat(name, F.lit(f">={threshold}")))
        for threshold in thresholds
    ]


@dataclass(frozen=True)
class RiskModel:
    """A binary classifier definition, with methods for training and scoring.

    Attributes:
        key: The columns that identify a sample.
        outcome: The boolean label column. Not required for scoring.
        risk: The name of the predicted probability column.
        factors: The only input columns that the model uses.
        traits: Builds the feature array from a sample's ``factors``; null elements are ignored.
        prior_spread: The prior standard deviation of a feature weight, in log-odds. It determines
            the L2 regularisation strength, which decreases as the training set grows.
    """

    key: Sequence[str]
    outcome: str
    risk: str
    factors: Sequence[str]
    traits: Callable[[], Column]
    prior_spread: float = 0.5

    def train(self, samples_df: DataFrame, output: str) -> None:
        """Fit the model and save its weights under ``output``, overwriting any existing weights.

        Samples with identical factors and label are first aggregated into one weighted row, so the
        optimiser iterates only over the aggregated rows.
        """
        spark = samples_df.sparkSession
        sample_counts_df = samples_df.groupBy(*self.factors, self.outcome).count()
        # One bias-only sample per class keeps the fit well defined on empty or single-class data.
        pseudo_samples_df = literal_table(
            spark,
            [([BASE], 0.0, 1), ([BASE], 1.0, 1)],
            "traits array<string>, label double, count bigint",
        )
        observed_df = sample_counts_df.select(
            F.array_compact(self._all_traits()),
            F.col(self.outcome).cast("double"),
            "count",
        )
        weights = self._fit(
            materialize(pseudo_samples_df.union(observed_df).hint("rebalance"))
        )
        weights_df = literal_table(
            spark, sorted(weights.items()), "trait string, weight double"
        )
        rounded_df = weights_df.withColumn("weight", F.col("weight").cast(_WEIGHT))
        with replacing(spark, self._path(output)) as staging_path:
            rounded_df.coalesce(1).write.parquet(staging_path)

    def weights(self, spark: SparkSession, output: str) -> DataFrame:
        """Load the feature weights saved by ``train``."""
        if not filesystem.children(spark, self._path(output)):
            raise FileNotFoundError(f"No model is stored in {self._path(output)}.")
        return spark.read.schema(f"trait string, weight {_WEIGHT}").parquet(
            self._path(output)
        )

    def score(self, samples_df: DataFrame, output: str) -> DataFrame:
        """Predict the risk of each sample using the saved model.

        Samples are scored row by row, falling back to a join if the model is too large to
        broadcast.
        """
        weights_df = self.weights(samples_df.sparkSession, output)
        output_cols = [
            name for name in (*self.key, self.outcome) if name in samples_df.columns
        ]
        samples_df = samples_df.select(
            *output_cols, F.array_compact(self._all_traits()).alias("traits")
        )
        if may_broadcast(weights_df):
            scored_df = _with_log_odds(samples_df, dict(weights_df.collect()))
        else:
            features_df = samples_df.select(
                *output_cols, F.explode("traits").alias("trait")
            )
            weighted_df = join_low_cardinality(features_df, weights_df, ["trait"])
            scored_df = weighted_df.groupBy(output_cols).agg(
                F.sum("weight").alias("log_odds")
            )
        return scored_df.select(
            *output_cols, (1 / (1 + F.exp(-F.col("log_odds")))).alias(self.risk)
        )

    def _fit(self, training_df: DataFrame) -> dict[str, float]:
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_ALL
        )
        vectorizer_model = vectorizer.fit(training_df)
        (sample_count,) = training_df.agg(F.sum("count")).first()
        lr_model = LogisticRegression(
            weightCol="count",
            standardization=False,
            regParam=1 / (sample_count * self.prior_spread**2),
            maxIter=_ALL,
            tol=_TOLERANCE,
        ).fit(vectorizer_model.transform(training_df))
        weights = dict(
            zip(
                vectorizer_model.vocabulary,
                lr_model.coefficients.toArray(),
                strict=True,
            )
        )
        weights[BASE] += lr_model.intercept
        return weights

    def _all_traits(self) -> Column:
        return F.array_append(self.traits(), BASE)

    def _path(self, output: str) -> str:
        return f"{output}/{self.risk}_model"


def _with_log_odds(samples_df: DataFrame, weights: dict) -> DataFrame:
    """Add ``log_odds``, summing feature weights as integer thousandths to keep the sum exact."""
    vectorizer_model = CountVectorizerModel.from_vocabulary(
        list(weights), "traits", "features"
    )
    scaled_weights_json = json.dumps(
        [int(weight * 1000) for weight in weights.values()]
    )
    scaled_weights = F.from_json(F.lit(scaled_weights_json), "array<bigint>")
    features = F.col("features")
    terms = F.zip_with(
        features["indices"], features["values"], lambda i, n: scaled_weights[i] * n
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    encoded_df = vectorizer_model.transform(samples_df).withColumn(
        "features", F.unwrap_udt(features)
    )
    return encoded_df.withColumn("log_odds", total / 1000)
