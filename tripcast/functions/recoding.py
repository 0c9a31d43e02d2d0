"""Map raw categories to broader groups. Matching is exact and unmapped values become null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, format_string, when

from tripcast import domain
from tripcast.functions.cleaning import fill_null_label
from tripcast.functions.constants import is_in


def recode(
    column: Column, groups: Mapping[str, Sequence[str]], keep: Sequence[str] = ()
) -> Column:
    """Map each value to its group name, leaving values in ``keep`` unchanged."""
    cases = [when(is_in(keep, column), column)] if keep else []
    cases += [when(is_in(members, column), group) for group, members in groups.items()]
    return coalesce(*cases)


def device_class(device_type: Column) -> Column:
    """Map a device type to Desktop, Phone, Tablet, other or unknown."""
    return recode(device_type, domain.DEVICE_CLASSES)


def browser_group(browser: Column) -> Column:
    """Group rare browsers as "other", leaving common ones unchanged."""
    return recode(browser, {"other": domain.RARE_BROWSERS}, keep=domain.COMMON_BROWSERS)


def provider_group(provider: Column) -> Column:
    """Group rare affiliate providers as "minority", leaving common ones unchanged."""
    return recode(
        provider, {"minority": domain.RARE_PROVIDERS}, keep=domain.COMMON_PROVIDERS
    )


def cell_name(action_type: Column, device: Column) -> Column:
    """Build an event's cell key from its action type and device class, such as click_Desktop."""
    return concat_ws("_", fill_null_label(action_type), fill_null_label(device))


def age_bucket(age: Column) -> Column:
    """Return the five-year age bucket used in population tables, such as 30-34, up to 100+."""
    start = floor(age / 5) * 5
    return when(age >= 100, "100+").when(
        age < 100, format_string("%d-%d", start, start + 4)
    )
