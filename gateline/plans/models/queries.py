"""Entry points for running the models on the tables in a data directory.

The risk models train on samples dated before ``day``, save the fitted model to ``output``, and score
samples from ``day`` onward. If ``trained`` is set, they skip training and use the model saved there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.defaults import FIRST_SCORED_DAY
from gateline.plans.models import gap_patterns, risks, signers
from gateline.plans.models.classifier import RiskModel
from gateline.sources.tables import Tables
from gateline.workspace import materialize, new_scratch_path


def late_signoff_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_SCORED_DAY,
    trained: bool = False,
) -> DataFrame:
    """Predict the probability that each upstream station of a finished unit is signed off after the gate."""
    tables = Tables(spark, data_dir)
    samples = risks.build_late_signoff_samples(tables.status, tables.rules)
    return _predict_risks(
        risks.LATE_SIGNOFF_MODEL,
        samples,
        output or new_scratch_path(spark, "model"),
        day,
        trained,
    )


def check_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = FIRST_SCORED_DAY,
    trained: bool = False,
) -> DataFrame:
    """Predict the probability that a finished unit fails each check, based on its station history."""
    tables = Tables(spark, data_dir)
    samples = risks.build_check_samples(tables.status, tables.checklist, tables.rules)
    return _predict_risks(
        risks.CHECK_FAILURE_MODEL,
        samples,
        output or new_scratch_path(spark, "model"),
        day,
        trained,
    )


def gap_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tractors with multiple gaps by their open items."""
    tables = Tables(spark, data_dir)
    return gap_patterns.gap_pattern_clusters(tables.feeds, tables.rules)


def signer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each employee's sign-off behavior deviates from their peers', for audit follow-up."""
    tables = Tables(spark, data_dir)
    return signers.signer_anomaly_scores(tables.status, tables.rules)


def _predict_risks(
    model: RiskModel, samples: DataFrame, output: str, day: date, trained: bool
) -> DataFrame:
    is_training_sample = F.col("report_date") < day
    if not trained:
        samples = materialize(samples)
        model.train(samples.filter(is_training_sample), output)
    return model.score(samples.filter(~is_training_sample), output)
