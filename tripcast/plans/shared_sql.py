"""DuckDB SQL fragments shared by the reference queries."""

from tripcast import domain
from tripcast.functions.constants import to_sql_literals

CLASS_NAMES = f"[{to_sql_literals(domain.CLASSES)}]"
CLASSES = f"SELECT i::INT AS class_index, {CLASS_NAMES}[i + 1] AS country FROM range(12) AS t(i)"

BOOKED = "(country_destination <> 'NDF')::INT"

FIRST_ACTIVE = """
    CASE WHEN regexp_matches(timestamp_first_active::VARCHAR, '^[0-9]{8}')
         THEN try_strptime(left(timestamp_first_active::VARCHAR, 8), '%Y%m%d')::DATE END
"""

DEVICE_CLASS = "CASE {} END".format(
    " ".join(
        f"WHEN device_type IN ({to_sql_literals(devices)}) THEN '{name}'"
        for name, devices in domain.DEVICE_CLASSES.items()
    )
)

BROWSER_GROUP = f"""
    CASE WHEN first_browser IN ({to_sql_literals(domain.COMMON_BROWSERS)}) THEN first_browser
         WHEN first_browser IN ({to_sql_literals(domain.RARE_BROWSERS)}) THEN 'other' END
"""

PROVIDER_GROUP = f"""
    CASE WHEN affiliate_provider IN ({to_sql_literals(domain.COMMON_PROVIDERS)}) THEN affiliate_provider
         WHEN affiliate_provider IN ({to_sql_literals(domain.RARE_PROVIDERS)}) THEN 'minority' END
"""

ALL_USERS = """
    SELECT 'train' AS cohort, * FROM train_users
    UNION ALL BY NAME
    SELECT 'test' AS cohort, *, 'NDF' AS country_destination FROM test_users
"""


def clean_events(source: str = "sessions") -> str:
    """Build SQL that cleans the events in ``source``.

    Drops events with no elapsed time, replaces placeholders with null, and adds the
    ``device_class`` and ``cell`` columns.
    """
    string_columns = ("user_id", "action", "action_type", "action_detail")
    nullif_exprs = ", ".join(
        f"nullif(nullif({c}, '-unknown-'), 'untracked') AS {c}" for c in string_columns
    )
    return f"""
        SELECT *, coalesce(action_type, 'nan') || '_' || coalesce(device_class, 'nan') AS cell
        FROM (SELECT * REPLACE ({nullif_exprs}), {DEVICE_CLASS} AS device_class FROM {source})
        WHERE NOT isnan(secs_elapsed)
    """


def usable_events(source: str = "sessions") -> str:
    """Build SQL that selects cleaned events from ``source`` with a non-null ``user_id``."""
    return f"SELECT * FROM ({clean_events(source)}) WHERE user_id IS NOT NULL"


def cell_statistics(source: str = "sessions") -> str:
    """Build SQL that aggregates the events in ``source`` by user and cell."""
    return f"""
        SELECT user_id, cell, count(*) AS n_events, sum(secs_elapsed) AS total_secs,
               avg(secs_elapsed) AS mean_secs, stddev_samp(secs_elapsed) AS std_secs,
               count(DISTINCT action) AS n_actions, count(DISTINCT action_detail) AS n_details
        FROM ({usable_events(source)})
        GROUP BY ALL
    """
