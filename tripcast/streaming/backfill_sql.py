"""DuckDB SQL queries defining the expected output of the streaming jobs after a full backfill."""

from tripcast.plans import activity_sql, evaluation_sql
from tripcast.plans.ingestion_sql import DELIVERED_EVENTS
from tripcast.plans.shared_sql import FIRST_ACTIVE, cell_statistics, usable_events

VISITOR_TOTALS = activity_sql.VISITOR_TOTALS
BLENDED_PREDICTIONS = evaluation_sql.BLENDED_PREDICTIONS
MODEL_QUALITY = evaluation_sql.MODEL_QUALITY

CELL_TIMINGS = f"SELECT * EXCLUDE (n_actions, n_details) FROM ({cell_statistics()})"

DESTINATION_ACTIVITY = """
    SELECT country_destination, coalesce(action_type, 'nan') AS action_type, count(*) AS n_events,
           count(secs_elapsed) AS n_timed, coalesce(sum(secs_elapsed), 0) / 60 AS total_minutes
    FROM sessions JOIN train_users ON user_id = id
    GROUP BY ALL
"""

WEEKLY_SIGNUPS = f"""
    SELECT date_trunc('week', {FIRST_ACTIVE})::DATE AS week_start,
           coalesce(nullif(affiliate_channel, '-unknown-'), 'nan') AS affiliate_channel,
           count(*) AS n_users, count(*) FILTER (country_destination <> 'NDF') AS n_booked
    FROM train_users WHERE week_start IS NOT NULL
    GROUP BY ALL
"""

INGESTED_EVENT_TOTALS = f"""
    SELECT file_name, coalesce(device_class, 'nan') AS device_class, count(*) AS n_events,
           sum(secs_elapsed) AS total_secs
    FROM ({usable_events(f"({DELIVERED_EVENTS})")})
    GROUP BY ALL
"""
