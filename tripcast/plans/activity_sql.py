"""DuckDB SQL equivalents of the event log jobs."""

from tripcast.plans.shared_sql import (
    ALL_USERS,
    cell_statistics,
    clean_events,
    usable_events,
)

CLEAN_EVENTS = f"""
    SELECT user_id, action, action_type, action_detail, device_class, cell, secs_elapsed
    FROM ({clean_events()})
"""

USER_CELL_STATISTICS = f"""
    SELECT *, n_events / sum(n_events) OVER visitor AS event_share,
           total_secs / nullif(sum(total_secs) OVER visitor, 0) AS secs_share
    FROM ({cell_statistics()})
    WINDOW visitor AS (PARTITION BY user_id)
"""

VISITOR_TOTALS = f"""
    SELECT user_id, count(*) AS n_events, sum(secs_elapsed) AS total_secs,
           count(DISTINCT action) AS n_actions, count(DISTINCT action_type) AS n_action_types,
           count(DISTINCT action_detail) AS n_details, count(DISTINCT device_class) AS n_devices
    FROM ({usable_events()})
    GROUP BY user_id
"""

USER_ACTIVITY_TOTALS = f"""
    SELECT cohort, id, (user_id IS NOT NULL)::INT AS sessions, totals.* EXCLUDE (user_id)
    FROM ({ALL_USERS}) LEFT JOIN ({VISITOR_TOTALS}) AS totals ON user_id = id
"""

CELL_VOCABULARY = f"""
    SELECT cell, (row_number() OVER (ORDER BY cell) - 1)::INT AS slot, count(*) AS n_events,
           count(DISTINCT user_id) AS n_users, count(*) > count(DISTINCT user_id) AS has_std,
           7 + (count(*) > count(DISTINCT user_id))::INT AS n_columns
    FROM ({usable_events()})
    GROUP BY cell
"""

ACTIVITY_FEATURES = f"""
    SELECT user_id AS id, feature, feature_value
    FROM (
        UNPIVOT (SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM ({VISITOR_TOTALS}))
        ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE feature_value
    )
    UNION ALL
    SELECT user_id, statistic || '__' || cell, feature_value
    FROM (
        UNPIVOT (
            SELECT user_id, cell, COLUMNS(* EXCLUDE (user_id, cell))::DOUBLE
            FROM ({USER_CELL_STATISTICS})
        ) ON COLUMNS(* EXCLUDE (user_id, cell)) INTO NAME statistic VALUE feature_value
    )
"""

ACTIVITY_PROFILE = f"""
    WITH ids AS (SELECT DISTINCT id FROM ({ALL_USERS})), activity AS ({ACTIVITY_FEATURES})
    SELECT * FROM activity WHERE id IN (FROM ids)
    UNION ALL
    SELECT id, 'sessions', (id IN (SELECT id FROM activity))::DOUBLE FROM ids
"""
