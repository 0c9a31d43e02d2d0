"""Build and store feature tables from a data folder, the first step of most jobs."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tripcast.domain import AGE_FILL_VALUE
from tripcast.operators.activity import cell_timings, usable_events, user_profiles
from tripcast.operators.encoding import CategoryVocabulary, CellVocabulary, count_cells
from tripcast.operators.features import (
    LAYOUT_FILE,
    FeatureLayout,
    activity_block,
    activity_fill_counts,
    feature_table,
)
from tripcast.operators.skew import apply_bloom_filter
from tripcast.plans.activity import read_usable_events
from tripcast.session import run_concurrently
from tripcast.sources import storage
from tripcast.sources.tables import read_table


class FeatureBuilder:
    """Builds feature tables from one data folder into ``folder``, aggregating the event log once.

    If ``with_activity`` is false, the activity block is left empty, which is cheaper and
    sufficient for the all-users model. ``sessions`` overrides the data folder's event log.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        with_activity: bool = True,
        sessions: DataFrame | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = storage.resolve_output_folder(spark, folder)
        self.with_activity = with_activity
        self._sessions = sessions
        self._reduced_log: DataFrame | None = None

    def users(self, cohort: str) -> DataFrame:
        """Read the raw users of the "train" or "test" cohort."""
        return read_table(self.spark, self.data_dir, f"{cohort}_users")

    def training_table(
        self,
        users: DataFrame | None = None,
        age_fill: float = AGE_FILL_VALUE,
        group_providers: bool = False,
    ) -> tuple[FeatureLayout, DataFrame]:
        """Fit the layout and write the feature table for labelled ``users`` (default: all).

        Users marked as ``held_out`` are included in the table but excluded from the fit.
        """
        users = self.users("train") if users is None else users
        train_users = (
            users.filter("NOT held_out") if "held_out" in users.columns else users
        )
        layout = self.fit_layout(train_users, age_fill, group_providers)
        return layout, self.write("train", users, layout)

    def fit_layout(
        self,
        users: DataFrame,
        age_fill: float = AGE_FILL_VALUE,
        group_providers: bool = False,
    ) -> FeatureLayout:
        """Fit categories on ``users`` and activity columns on the whole log, and save them."""
        fit_fns = [
            partial(CategoryVocabulary.from_users, users, group_providers),
            self._fit_cells,
        ]
        categories, cells = run_concurrently(self.spark, call, fit_fns)
        layout = FeatureLayout(categories, cells, age_fill)
        layout.save(self.spark, self.folder)
        return layout

    def saved_layout(self) -> FeatureLayout:
        """Load the saved layout, first fitting it on all labelled users if it is missing."""
        if not storage.is_json_complete(self.spark, f"{self.folder}/{LAYOUT_FILE}"):
            self.fit_layout(self.users("train"))
        return FeatureLayout.load(self.spark, self.folder)

    def activity(
        self, layout: FeatureLayout, users: DataFrame | None = None
    ) -> DataFrame:
        """Compute activity features from the event log.

        If ``users`` is given, the log is pruned with a Bloom filter, so other users may remain.
        """
        df = self._events() if self._reduced_log is None else self._reduced_log
        if users is not None:
            df = apply_bloom_filter(df, users.selectExpr("id AS user_id"), "user_id")
        agg_df = self._reduce(df) if self._reduced_log is None else df
        return (
            activity_block(agg_df, layout)
            if self.with_activity
            else activity_fill_counts(agg_df)
        )

    def write(self, cohort: str, users: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Write the features of ``users`` to the ``cohort`` feature table, and return it."""
        features = feature_table(users, self.activity(layout, users), layout)
        features_with_metadata = features.withMetadata("features", self._stamp(layout))
        return storage.write_table(features_with_metadata, self._table_path(cohort))

    def reuse_or_write(self, cohort: str, layout: FeatureLayout) -> DataFrame:
        """Reuse the cohort's table if it is complete and its metadata matches, else rebuild it."""
        if storage.is_complete(self.spark, self._table_path(cohort)):
            stored_df = self.spark.read.parquet(self._table_path(cohort))
            if stored_df.schema["features"].metadata == self._stamp(layout):
                return stored_df
        return self.write(cohort, self.users(cohort), layout)

    def _fit_cells(self) -> CellVocabulary:
        if self._reduced_log is None:
            self._reduced_log = storage.materialize(self._reduce(self._events()))
        if self.with_activity:
            return CellVocabulary.from_profiles(self._reduced_log)
        return CellVocabulary.from_counts(count_cells(self._reduced_log))

    def _events(self) -> DataFrame:
        if self._sessions is None:
            return read_usable_events(self.spark, self.data_dir)
        return usable_events(self._sessions)

    def _reduce(self, events: DataFrame) -> DataFrame:
        if self.with_activity:
            return user_profiles(events)
        return cell_timings(events).drop("mean_secs", "std_secs")

    def _table_path(self, cohort: str) -> str:
        return f"{self.folder}/{cohort}_features"

    def _stamp(self, layout: FeatureLayout) -> dict:
        return {"layout": layout.fingerprint, "with_activity": self.with_activity}
