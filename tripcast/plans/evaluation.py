"""Blend, rank and evaluate the class probabilities predicted for each user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit, row_number

from tripcast.domain import BACKTEST_START, CLASSES, MODEL_NAMES
from tripcast.functions.constants import array_literal
from tripcast.functions.dates import first_active_since
from tripcast.functions.scores import class_index, ndcg_at_k
from tripcast.models.validation import append_to_log
from tripcast.operators import metrics
from tripcast.sources.storage import resolve_output_folder
from tripcast.sources.tables import read_table, write_predictions

NDCG_DEPTHS = (4, 5)
GRADED_DEPTHS = (1, 4, 10, 20)


def blend_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average both models' probabilities per user and country.

    Users without session scores fall back to the all-users model.
    """
    return metrics.country_probabilities(
        _read_blended_scores(spark, data_dir), "blended"
    )


def write_prediction_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Write each user's most probable country under the blend as CSV, and read it back."""
    predictions = metrics.with_best_country(_read_blended_scores(spark, data_dir))
    return write_predictions(
        predictions, resolve_output_folder(spark, output_dir), one_file
    )


def rank_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` destinations by probability for each user and model."""
    valid_scores = metrics.filter_valid_scores(
        read_table(spark, data_dir, "class_scores")
    )
    return metrics.top_countries(valid_scores, k, "model_name").selectExpr(
        "id", "model_name", "place", "country", "probability AS score"
    )


def user_dcg(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = NDCG_DEPTHS
) -> DataFrame:
    """Return the true destination's rank and the DCG at each depth, per user and model."""
    depths = metrics.validate_depths(depths)
    gains = (ndcg_at_k(col("true_rank"), k).alias(f"dcg_{k}") for k in depths)
    return _read_graded_scores(spark, data_dir).select(
        "id", "model_name", "true_rank", *gains
    )


def ndcg_score(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = NDCG_DEPTHS
) -> DataFrame:
    """Compute each model's mean NDCG at each depth."""
    gain = ndcg_at_k(col("true_rank"), col("k"))
    return (
        _read_graded_scores(spark, data_dir)
        .withColumn("k", explode(array_literal(metrics.validate_depths(depths), "int")))
        .groupBy("model_name", "k")
        .agg(count("*").alias("n_users"), avg(gain).alias("ndcg"))
    )


def graded_dcg(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = GRADED_DEPTHS
) -> DataFrame:
    """Compute per-user DCG and NDCG of the all-users model's ranking against the session model.

    The session model's scores serve as graded relevance. Use ``metrics.with_graded_dcg`` to
    compare any other two columns.
    """
    joined_scores = metrics.join_model_scores(
        read_table(spark, data_dir, "class_scores")
    )
    matched_scores = joined_scores.filter("session_scores IS NOT NULL")
    gains = metrics.with_graded_dcg(
        matched_scores, "session_scores", "base_scores", depths
    )
    return gains.select("id", "k", "dcg", "ideal_dcg", "ndcg")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by true and predicted destination for each model, including zero counts."""
    counts = metrics.confusion_counts(
        _read_graded_scores(spark, data_dir), ["model_name"]
    )
    return metrics.explode_confusion_matrix(counts)


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's overall, balanced and chance-adjusted accuracy."""
    counts = metrics.confusion_counts(
        _read_graded_scores(spark, data_dir), ["model_name"]
    )
    return metrics.with_accuracies(counts).drop("confusion")


def append_validation_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Append one evaluation run per model to the log, and return the logged records."""
    folder = resolve_output_folder(spark, log_dir)
    scores = _read_graded_scores(spark, data_dir)

    def log_run(model_name: str) -> DataFrame:
        confusion = metrics.confusion_counts(
            scores.filter(col("model_name") == model_name)
        )
        record = metrics.with_accuracies(confusion).withColumns(
            {"model_name": lit(model_name), "adjusted_score": col("adjusted")}
        )
        log_entry = append_to_log([record], folder)
        return log_entry.select(
            "run_no", "model_name", "n_users", "confusion", "adjusted_score"
        )

    first_run, second_run = map(log_run, MODEL_NAMES)
    return first_run.union(second_run)


def destination_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall, precision and NDCG@5 of the blended predictions per destination."""
    users = metrics.graded(_read_blended_scores(spark, data_dir)).withColumns(
        {"hit": expr("label = prediction"), "gain": ndcg_at_k(col("true_rank"), 5)}
    )
    counts = (
        users.unpivot(["hit", "gain"], ["label", "prediction"], "role", "class_index")
        .groupBy("class_index")
        .agg(
            expr("count_if(role = 'label') AS n_actual"),
            expr("count_if(role = 'prediction') AS n_predicted"),
            expr("count_if(role = 'label' AND hit) AS n_correct"),
            expr("avg(gain) FILTER (WHERE role = 'label') AS ndcg_5"),
        )
    )
    count_cols = ["n_actual", "n_predicted", "n_correct"]
    return (
        _all_classes(spark)
        .join(counts, "class_index", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "country",
            *count_cols,
            "try_divide(n_correct, n_actual) AS recall",
            "try_divide(n_correct, n_predicted) AS hit_precision",
            "ndcg_5",
        )
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str, steps: int = 8) -> DataFrame:
    """Compute the blend's accuracy and NDCG@5 for session model weights from 0 to 1."""
    weights = array_literal((step / steps for step in range(steps + 1)), "double")
    return (
        metrics.join_model_scores(read_table(spark, data_dir, "class_scores"))
        .withColumn("session_weight", explode(weights))
        .transform(metrics.with_blend, col("session_weight"))
        .transform(metrics.graded)
        .groupBy("session_weight")
        .agg(
            count("*").alias("n_users"),
            expr("avg(int(prediction = label)) AS accuracy"),
            avg(ndcg_at_k(col("true_rank"), 5)).alias("ndcg_5"),
        )
    )


def prior_ranking_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline NDCG on a time-based holdout, ranking classes by training frequency."""
    counts = (
        read_table(spark, data_dir, "train_users")
        .withColumn("held_out", first_active_since(BACKTEST_START))
        .groupBy(class_index(col("country_destination")).alias("class_index"))
        .agg(
            expr("count_if(NOT held_out) AS n_train"),
            expr("count_if(held_out) AS n_held"),
        )
    )
    rank_window = Window.orderBy(desc("n_train"), desc("class_index"))
    dcg_sql = "sum(n_held / log2(place + 1)) OVER (ORDER BY place)"
    return (
        _all_classes(spark)
        .join(counts, "class_index", "left")
        .fillna(0)
        .select(
            row_number().over(rank_window).alias("place"),
            "country",
            "n_train",
            "n_held",
        )
        .withColumn(
            "ndcg_at_place", expr(f"try_divide({dcg_sql}, sum(n_held) OVER ())")
        )
    )


def _read_graded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.graded(
        metrics.filter_valid_scores(read_table(spark, data_dir, "class_scores"))
    )


def _read_blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_blend(
        metrics.join_model_scores(read_table(spark, data_dir, "class_scores"))
    )


def _all_classes(spark: SparkSession) -> DataFrame:
    return spark.tvf.posexplode(array_literal(CLASSES, "string")).toDF(
        "class_index", "country"
    )
