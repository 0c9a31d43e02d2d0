"""Jobs that clean and encode user records and split labelled users for training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull

from tripcast.domain import USER_ATTRIBUTES
from tripcast.functions.cleaning import filled_age, clean_age
from tripcast.functions.constants import lookup_index
from tripcast.functions.recoding import browser_group, provider_group
from tripcast.operators import sampling
from tripcast.operators.encoding import CategoryVocabulary, ClassList, count_categories
from tripcast.operators.users import DATE_FEATURES, clean_user_records, fit_age_fill
from tripcast.sources.storage import (
    read_json,
    resolve_output_folder,
    write_json,
    write_table,
)
from tripcast.sources.tables import read_all_users, read_table

VOCABULARY_FILE = "categories.json"


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled and new users in a common schema, with cleaned values and date features."""
    gender, *other_attributes = USER_ATTRIBUTES
    return clean_user_records(read_all_users(spark, data_dir)).select(
        "cohort",
        "id",
        *DATE_FEATURES,
        gender,
        "age",
        *other_attributes,
        "country_destination",
    )


def impute_age_from_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the age imputation value on labelled users, save it, and apply it to all users."""
    fill_value = fit_age_fill(read_table(spark, data_dir, "train_users"))
    write_json(
        spark, f"{resolve_output_folder(spark, output_dir)}/age_fill.json", fill_value
    )
    return read_all_users(spark, data_dir).select(
        "cohort",
        "id",
        filled_age(col("age"), fill_value).alias("age"),
        isnull(clean_age(col("age"))).alias("imputed"),
    )


def group_browsers_and_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's browser and affiliate provider, with rare categories grouped together."""
    return read_all_users(spark, data_dir).select(
        "cohort",
        "id",
        browser_group(col("first_browser")).alias("browser_group"),
        provider_group(col("affiliate_provider")).alias("provider_group"),
    )


def fit_category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary; return each category's vector index and user count."""
    folder = resolve_output_folder(spark, output_dir)
    users = read_table(spark, data_dir, "train_users")
    counts = write_table(count_categories(users), f"{folder}/category_counts")
    vocabulary = CategoryVocabulary.from_counts(counts)
    write_json(spark, f"{folder}/{VOCABULARY_FILE}", asdict(vocabulary))
    slot = lookup_index(vocabulary.names, concat_ws("=", "attribute", "category"))
    return counts.select("attribute", "category", slot.alias("slot"), "n_users")


def one_hot_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary, then reload it to one-hot encode the new users.

    ``slots`` holds each user's non-zero vector indices. Categories unseen in training are omitted.
    """
    folder = resolve_output_folder(spark, output_dir)
    fit_category_vocabulary(spark, data_dir, folder)
    vocabulary = CategoryVocabulary(**read_json(spark, f"{folder}/{VOCABULARY_FILE}"))
    users = read_table(spark, data_dir, "test_users")
    return users.withColumn("slots", vocabulary.slots()).selectExpr(
        "id",
        f"{len(vocabulary.names)} AS vector_size",
        "slots",
        f"{len(vocabulary.categories)} - size(slots) AS n_unseen",
    )


def encode_and_weight_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each labelled user a class index and balanced class weight; save the class list."""
    users = read_table(spark, data_dir, "train_users")
    classes = ClassList.fit(users)
    write_json(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/classes.json",
        asdict(classes),
    )
    destination = col("country_destination")
    return users.select(
        "id",
        destination,
        classes.encode(destination).alias("label"),
        classes.weight(destination).alias("class_weight"),
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.1,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Assign a reproducible random fraction of the labelled users to the holdout set."""
    users = read_table(spark, data_dir, "train_users").select(
        "id", "country_destination"
    )
    return sampling.with_holdout(users, share, seed).selectExpr(
        "id", "country_destination", "IF(held_out, 'holdout', 'train') AS split_name"
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 3,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled users to cross-validation folds, stratified by destination."""
    users = read_table(spark, data_dir, "train_users").select(
        "id", "country_destination"
    )
    return sampling.with_folds(users, "country_destination", n_folds, seed)


def shuffle_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Save the labelled users' ids in a random order that is reproducible for a given seed."""
    ids = read_table(spark, data_dir, "train_users").select("id")
    shuffled = sampling.with_shuffle_position(ids, seed).orderBy("shuffle_position")
    return write_table(
        shuffled, f"{resolve_output_folder(spark, output_dir)}/shuffled_ids"
    )
