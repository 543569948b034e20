"""Train, calibrate, evaluate and save a churn model, and flag which subscribers to contact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, struct

from tillwise.functions.draws import SEED
from tillwise.ml.forest import ForestSettings
from tillwise.ml.model import MAX_ROWS, Model, new_stamp, train_calibrated, train_tuned
from tillwise.ml.search import draw_settings
from tillwise.operators import evaluation
from tillwise.operators.evaluation import Campaign
from tillwise.operators.features import TARGET, select_labelled_rows
from tillwise.operators.profiling import preview, profile, value_shares
from tillwise.operators.sampling import with_split
from tillwise.session import (
    run_concurrently,
    repartition_across_cores,
    create_small_dataframe,
)
from tillwise.sources.outputs import OutputFolder, OutputVersion

KEY = "customer_id"

_SUMMARY_SCHEMA = """
    stamp string, dataset_rows bigint, dataset_columns int, predictor_columns int,
    train_rows bigint, test_rows bigint, churn_rate_train double, churn_rate_test double,
    accuracy double, precision double, recall double, f1 double, roc_auc double,
    business_threshold double"""


def run(
    subscribers: DataFrame,
    output_dir: str,
    candidates: Sequence[ForestSettings] | None = None,
    campaign: Campaign = Campaign(),
    seed: int = SEED,
    max_rows: int = MAX_ROWS,
) -> OutputVersion:
    """Train and evaluate a churn model on an 80/20 split of the labelled subscribers.

    Hyperparameters are tuned over ``candidates`` (six random ones by default); a single candidate
    skips the search. Test rows are excluded from all fitting, including medians. The model is
    fitted on at most ``max_rows`` training rows, then scores every row of both splits.

    The output version contains ``scores``, the data and model reports, the model as
    ``churn_model_<stamp>`` and a copy of ``summary`` as ``run_summary_<stamp>.json``.
    """
    spark = subscribers.sparkSession
    stamp = new_stamp()
    candidates = candidates or draw_settings(seed=seed)
    labelled_df = with_split(select_labelled_rows(subscribers), "label", KEY, seed=seed)
    train_df = labelled_df.filter(col("split") == "train").drop("split")
    reports = _build_data_reports(subscribers)
    if len(candidates) == 1:
        model = train_calibrated(train_df, KEY, candidates[0], seed, max_rows)
    else:
        model, search = train_tuned(train_df, KEY, candidates, seed, max_rows)
        reports["trials"] = search.report()

    with OutputFolder(spark, output_dir).new_version() as version:
        prediction_cols = [
            "probability",
            "predicted",
            campaign.contact("probability").alias("contact"),
        ]
        scored_df = model.score(repartition_across_cores(labelled_df, KEY))
        saved_scores_df = version.write(
            "scores", scored_df.select(KEY, "label", "split", *prediction_cols)
        )
        model.save(spark, version.path, stamp)
        test_df = evaluation.select_valid_predictions(
            saved_scores_df.filter(col("split") == "test"), "label", "probability"
        )
        reports |= _build_evaluation_reports(test_df, campaign) | {
            "top_features": model.top_features(spark)
        }
        version.write_all(reports)
        summary = _summary(version, model, stamp, campaign)
        version.write_note(f"run_summary_{stamp}", summary)
        version.write(
            "summary",
            create_small_dataframe(spark, [tuple(summary.values())], _SUMMARY_SCHEMA),
        )
    return version


def _build_data_reports(subscribers: DataFrame) -> dict[str, DataFrame]:
    return {
        "first_rows": preview(subscribers, [KEY]),
        "columns": profile(subscribers),
        "churn_shares": value_shares(subscribers, [TARGET]),
    }


def _build_evaluation_reports(
    test_df: DataFrame, campaign: Campaign
) -> dict[str, DataFrame]:
    counts_df = evaluation.confusion_counts(test_df, col("predicted"))
    auc = evaluation.roc_auc(test_df).select("auc").scalar()
    return {
        "test_metrics": evaluation.with_metrics(counts_df).withColumn("roc_auc", auc),
        "class_report": evaluation.classification_report(counts_df),
        "confusion": evaluation.confusion_matrix(counts_df),
        "roc_curve": evaluation.roc_curve(test_df),
        "threshold_metrics": evaluation.threshold_metrics(test_df, campaign),
    }


def _summary(
    version: OutputVersion, model: Model, stamp: str, campaign: Campaign
) -> dict:
    split_stats_df = (
        version.read("scores").groupBy("split").agg(struct(count("*"), avg("label")))
    )
    column_profiles, split_stats, metrics = run_concurrently(
        version.spark,
        [
            version.read("columns").collect,
            split_stats_df.collect,
            version.read("test_metrics").first,
        ],
    )
    train_stats, test_stats = (
        dict(split_stats).get(split, (0, None)) for split in ("train", "test")
    )
    feature_cols = (
        model.preparation.numeric_columns + model.preparation.categorical_columns
    )
    return {
        "stamp": stamp,
        "dataset_rows": column_profiles[0]["row_count"],
        "dataset_columns": len(column_profiles),
        "predictor_columns": len(feature_cols),
        "train_rows": train_stats[0],
        "test_rows": test_stats[0],
        "churn_rate_train": train_stats[1],
        "churn_rate_test": test_stats[1],
        **{
            name: metrics[name]
            for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
        },
        "business_threshold": campaign.threshold,
    }
