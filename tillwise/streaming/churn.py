"""Score streaming account snapshots with a saved model and store each customer's latest score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.columns import filter_not_null
from tillwise.ml.model import Model
from tillwise.operators.evaluation import Campaign
from tillwise.sources import files
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming.sinks import KeyedTable, start_stream


def start(
    intake: DataFrame,
    output_dir: str,
    model_dir: str,
    campaign: Campaign = Campaign(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the score of each customer's latest snapshot, ignoring older ones that arrive late."""
    spark = intake.sparkSession
    model = Model.load(spark, model_dir)
    _pin_model(spark, output_dir, model_dir)
    latest_score = F.max(struct("received_at", "intake_id", "probability"))
    scores_df = (
        model.score(filter_not_null(intake, "customer_id"))
        .groupBy("customer_id")
        .agg(latest_score.alias("newest"))
        .select(
            "customer_id",
            "newest.intake_id",
            "newest.received_at",
            "newest.probability",
        )
        .withColumn("contact", campaign.contact("probability"))
    )
    return start_stream(
        scores_df, output_dir, _get_scores_table(spark, output_dir).upsert, every=every
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each customer's latest churn probability and contact flag."""
    return _get_scores_table(spark, output_dir).read()


def _get_scores_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(OutputFolder(spark, output_dir), ["customer_id"])


def _pin_model(spark: SparkSession, output_dir: str, model_dir: str) -> None:
    """Record the model path and reject a different one on restart, to avoid mixing scores."""
    metadata_path = f"{output_dir}/_model.json"
    model_dir = model_dir.rstrip("/")
    if not files.exists(spark, metadata_path):
        files.write_json(spark, metadata_path, model_dir)
    elif (pinned_model_dir := files.read_json(spark, metadata_path)) != model_dir:
        raise ValueError(
            f"{output_dir} holds scores of the model in {pinned_model_dir}"
        )
