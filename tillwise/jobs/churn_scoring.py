"""Score new accounts with a saved churn model."""

from pyspark.sql import DataFrame

from tillwise.ml.model import Model
from tillwise.operators.evaluation import Campaign
from tillwise.sources.outputs import OutputFolder, OutputVersion


def run(
    intake: DataFrame, output_dir: str, model_dir: str, campaign: Campaign = Campaign()
) -> OutputVersion:
    """Score each account snapshot, add a ``contact`` flag and write the ``scores`` table."""
    decisions_df = scores(intake, model_dir).withColumn(
        "contact", campaign.contact("probability")
    )
    return OutputFolder(intake.sparkSession, output_dir).publish(
        {"scores": decisions_df}
    )


def scores(intake: DataFrame, model_dir: str) -> DataFrame:
    """Predict each snapshot's churn probability and label using only the saved model artifacts."""
    scored_df = Model.load(intake.sparkSession, model_dir).score(intake)
    return scored_df.select("intake_id", "customer_id", "probability", "predicted")
