"""Build the feature table: one row per user, with a sparse vector whose layout is set in training.

The layout's blocks are, in order: date, numeric, one_hot and activity. The all-users model uses
the first three for every user; the session model uses the last three for users with events.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline_outer,
    lit,
    size,
    transform,
)

from tripcast.domain import (
    AGE_FILL_VALUE,
    ALL_USERS_MODEL,
    SESSION_MODEL,
    USER_ATTRIBUTES,
)
from tripcast.functions.constants import lookup_name
from tripcast.functions.vectors import (
    VECTOR_TYPE,
    sparse_entry,
    to_sparse,
    unzip_vector,
    filter_slot_range,
    zip_vector,
)
from tripcast.operators.activity import USER_STATISTICS
from tripcast.operators.encoding import (
    CELL_STATISTICS,
    CategoryVocabulary,
    CellVocabulary,
)
from tripcast.operators.users import (
    DATE_FEATURES,
    clean_user_records,
    missing_attribute_count,
)
from tripcast.sources.storage import read_json, write_json

LAYOUT_FILE = "feature_layout.json"
NUMERIC_FEATURES = ("age", "signup_flow", "NANs")
MODEL_BLOCKS = {
    ALL_USERS_MODEL: ("date", "numeric", "one_hot"),
    SESSION_MODEL: ("numeric", "one_hot", "activity"),
}


@dataclass(frozen=True)
class FeatureLayout:
    """The fitted state needed to compute the same features as in training."""

    categories: CategoryVocabulary
    cells: CellVocabulary
    age_fill: float = AGE_FILL_VALUE

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read the layout saved in ``folder``."""
        saved = read_json(spark, f"{folder}/{LAYOUT_FILE}")
        categories = CategoryVocabulary(**saved["categories"])
        return cls(categories, CellVocabulary(**saved["cells"]), saved["age_fill"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the encoders, plus the feature names in slot order for downstream consumers."""
        write_json(
            spark, f"{folder}/{LAYOUT_FILE}", asdict(self) | {"names": self.names}
        )

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the layout, used to identify which layout a stored table was built with."""
        return sha256(repr(self).encode()).hexdigest()

    @cached_property
    def blocks(self) -> dict[str, Sequence[str]]:
        """The feature names in each block."""
        return {
            "date": DATE_FEATURES,
            "numeric": NUMERIC_FEATURES,
            "one_hot": self.categories.names,
            "activity": self.cells.names,
        }

    @cached_property
    def names(self) -> list[str]:
        """All feature names, in slot order."""
        return [name for names in self.blocks.values() for name in names]

    @cached_property
    def block_slots(self) -> dict[str, range]:
        """The slot range of each block."""
        boundaries = pairwise(accumulate(map(len, self.blocks.values()), initial=0))
        return {block: range(*bounds) for block, bounds in zip(self.blocks, boundaries)}

    @cached_property
    def input_slots(self) -> dict[str, range]:
        """The slot range per input: a date or numeric feature, an attribute, or all activity."""
        widths = dict.fromkeys((*DATE_FEATURES, *NUMERIC_FEATURES), 1)
        widths |= {
            name: len(values) for name, values in self.categories.categories.items()
        }
        widths["activity"] = len(self.cells.names)
        boundaries = pairwise(accumulate(widths.values(), initial=0))
        return {name: range(*bounds) for name, bounds in zip(widths, boundaries)}

    def model_slots(self, model_name: str) -> range:
        """Return the slot range available to a model."""
        first, *_, last = MODEL_BLOCKS[model_name]
        return range(self.block_slots[first].start, self.block_slots[last].stop)

    def slots_of(self, names: Sequence[str]) -> list[int]:
        """Return the slots of the named features, in the order given."""
        slot_by_name = {name: slot for slot, name in enumerate(self.names)}
        return [slot_by_name[name] for name in names]

    def names_by_block(self, slots: Sequence[int]) -> list[str]:
        """Return the feature names for ``slots``, ordered by block and then by name."""
        selected = {self.names[slot] for slot in slots}
        return [
            name
            for names in self.blocks.values()
            for name in sorted(selected & set(names))
        ]

    def feature_name(self) -> Column:
        """Return a ``feature`` column that maps each row's ``slot`` to its feature name."""
        return lookup_name(self.names, col("slot")).alias("feature")

    def block_name(self) -> Column:
        """Return a ``block`` column that maps each row's ``slot`` to its block name."""
        blocks = (block for block, names in self.blocks.items() for _ in names)
        return lookup_name(blocks, col("slot")).alias("block")


def activity_block(profiles: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return the sparse ``activity`` vector and its entry count for each active ``id``."""
    vector = layout.cells.vector(layout.block_slots["activity"].start)
    block_df = profiles.select(col("user_id").alias("id"), vector.alias("activity"))
    return block_df.withColumn("n_filled", size("activity"))


def activity_fill_counts(timings: DataFrame) -> DataFrame:
    """Like ``activity_block``, but compute only the counts, which the all-users model needs.

    Using ``cell_timings`` as input avoids the expensive distinct counts. Only two of a cell's
    columns can be null: the standard deviation of a single event, and the time share of a user
    whose total duration is zero.
    """
    n_filled = f"""
        {len(USER_STATISTICS)} + {len(CELL_STATISTICS)} * count(*)
        - count_if(n_events = 1) - IF(sum(total_secs) = 0, count(*), 0)
    """
    counts_df = timings.groupBy(col("user_id").alias("id")).agg(
        expr(n_filled).cast("int").alias("n_filled")
    )
    return counts_df.withColumn("activity", lit(None).cast(VECTOR_TYPE))


def with_missing_counts(
    users: DataFrame, activity: DataFrame, cells: CellVocabulary
) -> DataFrame:
    """Join cleaned users to their activity, adding the ``sessions`` flag and null counts."""
    compact_df = activity.withColumn("activity", unzip_vector(col("activity")))
    # Force a sort-merge join: both sides grow with the data, and Spark underestimates vector size.
    return users.join(compact_df.hint("merge"), "id", "left").withColumns(
        {
            "activity": zip_vector(col("activity")),
            "sessions": expr("int(n_filled IS NOT NULL)"),
            "user_nulls": missing_attribute_count(),
            "activity_nulls": expr(f"{len(cells.names)} - nvl(n_filled, 0)"),
        }
    )


def feature_table(
    users: DataFrame, activity: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Return ``id``, the ``sessions`` flag and slot-ordered ``features`` for each raw user.

    Columns that are not feature inputs, such as the destination, are passed through.
    """
    cleaned_df = clean_user_records(users, layout.age_fill)
    passthrough_cols = cleaned_df.drop(
        *DATE_FEATURES, *NUMERIC_FEATURES, *USER_ATTRIBUTES
    ).columns
    one_hot_slots = layout.categories.slots(layout.block_slots["one_hot"].start)
    features = concat(
        to_sparse(array(*DATE_FEATURES, *NUMERIC_FEATURES)),
        transform(one_hot_slots, lambda slot: sparse_entry(slot, lit(1.0))),
        coalesce("activity", array().cast(VECTOR_TYPE)),
    )
    return (
        with_missing_counts(cleaned_df, activity, layout.cells)
        .withColumn("NANs", expr("user_nulls + activity_nulls"))
        .select(*passthrough_cols, "sessions", features.alias("features"))
    )


def is_served_by(model_name: str) -> Column:
    """Return a predicate for the feature table rows that a model applies to."""
    return expr("sessions = 1") if model_name == SESSION_MODEL else lit(True)


def select_model_inputs(
    df: DataFrame, layout: FeatureLayout, model_name: str
) -> DataFrame:
    """Select a model's users and feature blocks. Users with events are inputs to both models."""
    model_features = filter_slot_range(col("features"), layout.model_slots(model_name))
    return df.filter(is_served_by(model_name)).withColumn("features", model_features)


def explode_features(df: DataFrame, *columns: str) -> DataFrame:
    """Convert to long format: one row per vector entry with ``columns``, ``slot`` and ``value``."""
    # With a plain inline, Spark would recompute derived vectors twice to check if they are empty.
    return df.select(*columns, inline_outer("features")).filter("slot IS NOT NULL")
