"""Fitted encoders that define the ordered categories, activity columns and class labels.

Each encoder is fitted with an aggregation, checked for size and embedded as a literal, so applying
it needs no join or shuffle. Strings are sorted by code point.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    transform,
    when,
    zip_with,
)

from tripcast.domain import CLASSES, ENCODED_ATTRIBUTES, USER_PLACEHOLDERS
from tripcast.functions.cleaning import nullify_placeholders_in_columns, fill_null_label
from tripcast.functions.constants import array_literal, lookup_index, lookup_name
from tripcast.functions.recoding import browser_group, provider_group
from tripcast.functions.vectors import to_sparse
from tripcast.operators.activity import USER_STATISTICS, cell_shares
from tripcast.sources.storage import collect_bounded

# Cardinality above these limits means free text or ids have leaked into a categorical column.
MAX_CATEGORIES = 50_000
MAX_CELLS = 10_000

# std_secs must come last because it is omitted for cells where no user has at least two events.
CELL_STATISTICS = (
    "n_events",
    "total_secs",
    "mean_secs",
    "n_actions",
    "n_details",
    "event_share",
    "secs_share",
    "std_secs",
)


def category_columns(group_providers: bool = False) -> dict[str, Column]:
    """Return a non-null category expression for each encoded user attribute."""
    columns = nullify_placeholders_in_columns(ENCODED_ATTRIBUTES, USER_PLACEHOLDERS)
    columns["first_browser"] = browser_group(columns["first_browser"])
    if group_providers:
        columns["affiliate_provider"] = provider_group(columns["affiliate_provider"])
    return {name: fill_null_label(col) for name, col in columns.items()}


def count_categories(
    users: DataFrame, by: tuple[str, ...] = (), group_providers: bool = False
) -> DataFrame:
    """Count users per attribute and category, in one pass for all attributes."""
    categories = users.withColumns(category_columns(group_providers)).unpivot(
        list(by), list(ENCODED_ATTRIBUTES), "attribute", "category"
    )
    return categories.groupBy(*by, "attribute", "category").agg(
        count("*").alias("n_users")
    )


def count_cells(cells: DataFrame) -> DataFrame:
    """Count events and users per cell, and flag whether any user has the two events a stddev needs.

    ``cells`` has one row per user and cell.
    """
    return cells.groupBy("cell").agg(
        F.sum("n_events").alias("n_events"),
        count("*").alias("n_users"),
        expr("max(n_events) > 1").alias("has_std"),
    )


@dataclass(frozen=True)
class CategoryVocabulary:
    """One-hot encoding vocabulary with the sorted categories of each encoded attribute."""

    categories: dict[str, list[str]]
    group_providers: bool = False

    @classmethod
    def from_counts(cls, counts: DataFrame, group_providers: bool = False) -> Self:
        """Fit on the result of ``count_categories``."""
        rows = collect_bounded(
            counts.select("attribute", "category"), MAX_CATEGORIES, "categories"
        )
        categories = {name: [] for name in ENCODED_ATTRIBUTES}
        for attribute, category in sorted(rows):
            categories[attribute].append(category)
        return cls(categories, group_providers)

    @classmethod
    def from_users(cls, users: DataFrame, group_providers: bool = False) -> Self:
        """Fit on raw users."""
        counts = count_categories(users, group_providers=group_providers)
        return cls.from_counts(counts, group_providers)

    @property
    def names(self) -> list[str]:
        """Feature names in index order, such as gender=MALE."""
        return [
            f"{name}={value}"
            for name, values in self.categories.items()
            for value in values
        ]

    def slots(self, offset: int = 0) -> Column:
        """Return a user's active one-hot indices in ascending order, skipping unseen categories."""
        columns = category_columns(self.group_providers)
        starts = accumulate(map(len, self.categories.values()), initial=offset)
        indices = (
            lookup_index(values, columns[name]) + start
            for (name, values), start in zip(self.categories.items(), starts)
        )
        return array_compact(array(*indices))


@dataclass(frozen=True)
class CellVocabulary:
    """Activity feature layout: user totals, then each cell's ``CELL_STATISTICS`` up to its width."""

    widths: dict[str, int]

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Self:
        """Fit on the result of ``count_cells``."""
        rows = collect_bounded(
            counts.select("cell", "has_std"), MAX_CELLS, "activity cells"
        )
        full_width = len(CELL_STATISTICS)
        return cls(
            {
                cell: full_width if has_std else full_width - 1
                for cell, has_std in sorted(rows)
            }
        )

    @classmethod
    def from_profiles(cls, profiles: DataFrame) -> Self:
        """Fit on the result of ``user_profiles``."""
        return cls.from_counts(count_cells(profiles.select(inline("cells"))))

    @property
    def names(self) -> list[str]:
        """Feature names in index order, such as n_events or mean_secs__click_Desktop."""
        return [*USER_STATISTICS] + [
            f"{statistic}__{cell}"
            for cell, width in self.widths.items()
            for statistic in CELL_STATISTICS[:width]
        ]

    def vector(self, offset: int = 0) -> Column:
        """Encode a profile as a sorted sparse vector. Unseen cells only count towards the totals."""
        widths = array_literal(self.widths.values(), "int")
        cell_offset = offset + len(USER_STATISTICS)
        starts = array_literal(
            accumulate(self.widths.values(), initial=cell_offset), "int"
        )

        def encode_cell(cell: Column, index: Column) -> Column:
            shares = cell_shares(cell)
            values = [
                shares[name] if name in shares else cell[name]
                for name in CELL_STATISTICS
            ]
            features = F.slice(array(*values), 1, get(widths, index))
            return to_sparse(features, get(starts, index))

        indices = transform(
            "cells", lambda cell: lookup_index(self.widths, cell["cell"])
        )
        cell_vectors = array_compact(zip_with("cells", indices, encode_cell))
        return concat(to_sparse(array(*USER_STATISTICS), offset), flatten(cell_vectors))


@dataclass(frozen=True)
class ClassList:
    """Label encoder holding the sorted observed destinations and their user counts."""

    sizes: dict[str, int]

    @classmethod
    def fit(cls, users: DataFrame) -> Self:
        """Count labelled users per destination, raising ``ValueError`` on an unknown class."""
        destination = F.col("country_destination")
        counts = users.groupBy(when(destination.isin(*CLASSES), destination)).count()
        sizes = dict(counts.collect())
        if None in sizes:
            raise ValueError(
                f"{sizes[None]:,} users have a destination outside {CLASSES}"
            )
        return cls(dict(sorted(sizes.items())))

    @property
    def balanced_weights(self) -> dict[str, float]:
        """Class weights that give every class the same total weight and average 1 per user."""
        total = sum(self.sizes.values())
        return {
            name: total / (len(self.sizes) * size) for name, size in self.sizes.items()
        }

    def encode(self, destination: Column) -> Column:
        """Map a destination to its label index."""
        return lookup_index(self.sizes, destination)

    def decode(self, label: Column) -> Column:
        """Map a label index back to its destination."""
        return lookup_name(self.sizes, label)

    def weight(self, destination: Column) -> Column:
        """Return the balanced class weight for a destination."""
        weights = array_literal(self.balanced_weights.values(), "double")
        return get(weights, self.encode(destination))
