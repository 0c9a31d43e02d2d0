"""DuckDB SQL reference queries for the exploratory analyses."""

from tripcast.domain import USER_ATTRIBUTES
from tripcast.functions.constants import to_sql_literals
from tripcast.plans.activity_sql import USER_CELL_STATISTICS
from tripcast.plans.shared_sql import BOOKED, DEVICE_CLASS, FIRST_ACTIVE

_EVENTS = f"""
    SELECT sessions.*, country_destination, {BOOKED} AS booked
    FROM sessions JOIN train_users ON user_id = id
"""

_USAGE = f"""
    SELECT user_id, dimension, category, country_destination, booked, count(*) AS n_events,
           coalesce(sum(secs_elapsed), 0) / 60 AS total_minutes
    FROM (
        SELECT *, unnest(['action_type', 'device_type']) AS dimension,
               unnest([action_type, {DEVICE_CLASS}]) AS category
        FROM ({_EVENTS})
    )
    GROUP BY ALL
"""

_GAPS = f"""
    SELECT id, year({FIRST_ACTIVE})::INT AS active_year, {BOOKED} AS booked,
           ({FIRST_ACTIVE} - date_account_created)::INT AS gap_days
    FROM train_users
    WHERE active_year BETWEEN 2010 AND 2014
"""

POPULATION_BY_AGE_AND_GENDER = """
    SELECT age_bucket, country_destination,
           row_number() OVER (PARTITION BY age_bucket ORDER BY country_destination)::INT
               AS country_no,
           max(population_in_thousands) FILTER (gender = 'male') AS male_thousands,
           max(population_in_thousands) FILTER (gender = 'female') AS female_thousands
    FROM age_gender_bkts
    GROUP BY age_bucket, country_destination
"""

BOOKERS_PER_POPULATION = """
    WITH bookers AS (
        SELECT id, country_destination, lower(gender) AS gender, floor(age / 5)::INT * 5 AS low,
               if(low >= 100, '100+', low || '-' || (low + 4)) AS age_bucket
        FROM train_users
        WHERE age > 14 AND age < 110 AND gender IN ('MALE', 'FEMALE')
    )
    SELECT age_bucket, country_destination, gender, count(id) AS n_bookers,
           1000 * count(id) / nullif(population_in_thousands, 0) AS per_million,
           count(id) / nullif(sum(count(id)) OVER (PARTITION BY age_bucket, gender), 0)
               AS destination_share
    FROM age_gender_bkts LEFT JOIN bookers USING (age_bucket, country_destination, gender)
    GROUP BY age_bucket, country_destination, gender, population_in_thousands
"""

BOOKERS_NOT_IN_ENGLISH = f"""
    SELECT *, {BOOKED} AS booked FROM train_users
    WHERE booked = 1 AND language IS DISTINCT FROM 'en'
"""

EVENTS_OF_LABELLED_USERS = "FROM sessions WHERE user_id IN (SELECT id FROM train_users)"

CATEGORY_DOMAIN = f"""
    SELECT DISTINCT dimension, coalesce(category, 'nan') AS category FROM ({_USAGE})
"""

USER_HETEROGENEITY = f"""
    SELECT user_id, dimension, country_destination,
           count(DISTINCT coalesce(category, 'nan'))::INT AS n_distinct
    FROM ({_USAGE}) GROUP BY ALL
"""

LABELLED_EVENTS = f"""
    SELECT user_id, action, action_type, action_detail, device_type,
           secs_elapsed / 60 AS min_elapsed, country_destination, booked
    FROM ({_EVENTS})
"""

USER_CATEGORY_TOTALS = (
    f"SELECT * EXCLUDE (booked) FROM ({_USAGE}) WHERE category IS NOT NULL"
)

MEDIANS_BY_BOOKED = f"""
    SELECT dimension, booked, category, count(*) AS n_users,
           median(total_minutes) AS median_minutes, median(n_events) AS median_events
    FROM ({_USAGE}) WHERE category IS NOT NULL
    GROUP BY ALL
"""

MEDIANS_BY_DESTINATION = f"""
    WITH usage AS ({_USAGE})
    SELECT dimension, country_destination, category, count(user_id) AS n_users,
           coalesce(median(total_minutes), 0) AS median_minutes,
           coalesce(median(n_events), 0) AS median_events
    FROM (SELECT DISTINCT dimension, country_destination FROM usage)
    JOIN (SELECT DISTINCT dimension, coalesce(category, 'nan') AS category FROM usage)
        USING (dimension)
    LEFT JOIN usage USING (dimension, country_destination, category)
    GROUP BY ALL
"""


def _heterogeneity(cohort_column: str) -> str:
    return f"""
        SELECT dimension, {cohort_column}, n_distinct, count(*) AS n_users,
               count(*) / sum(count(*)) OVER (PARTITION BY dimension, {cohort_column}) AS share
        FROM (SELECT *, {BOOKED} AS booked FROM ({USER_HETEROGENEITY}))
        GROUP BY dimension, {cohort_column}, n_distinct
    """


HETEROGENEITY_BY_BOOKED = _heterogeneity("booked")
HETEROGENEITY_BY_DESTINATION = _heterogeneity("country_destination")

ACTION_USAGE_BY_BOOKED = f"""
    WITH labelled AS ({_EVENTS}),
    usage AS (
        SELECT booked, action, action_detail, user_id, count(*) AS n_events,
               coalesce(sum(secs_elapsed), 0) / 60 AS total_minutes
        FROM labelled WHERE action IS NOT NULL AND action_detail IS NOT NULL
        GROUP BY ALL
    )
    SELECT booked, action, action_detail, count(*) AS n_users, count(*) / n_visitors AS reach,
           median(n_events) AS median_events, median(total_minutes) AS median_minutes
    FROM usage
    JOIN (SELECT booked, count(DISTINCT user_id) AS n_visitors FROM labelled GROUP BY booked)
        USING (booked)
    GROUP BY booked, action, action_detail, n_visitors
"""

CELL_PROFILE_BY_DESTINATION = f"""
    WITH cells AS (FROM ({USER_CELL_STATISTICS}) JOIN train_users ON user_id = id),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT cell) FROM cells)) AS cell
        FROM (SELECT country_destination, count(DISTINCT id) AS n_active FROM cells GROUP BY ALL)
    )
    SELECT country_destination, cell, count(id) AS n_users,
           coalesce(sum(event_share), 0) / n_active AS mean_event_share,
           coalesce(sum(secs_share), 0) / n_active AS mean_secs_share
    FROM grid LEFT JOIN cells USING (country_destination, cell)
    GROUP BY country_destination, cell, n_active
"""

_ATTRIBUTE_VALUES = f"""
    SELECT id, country_destination, unnest([{to_sql_literals(USER_ATTRIBUTES)}]) AS attribute,
           unnest([{", ".join(f"{name}::VARCHAR" for name in USER_ATTRIBUTES)}]) AS category
    FROM train_users
"""

ATTRIBUTE_SHARES = f"""
    WITH counted AS (
        FROM ({_ATTRIBUTE_VALUES})
        WHERE category IS NOT NULL AND NOT (attribute = 'language' AND category = 'en')
    ),
    shares AS (
        SELECT attribute, country_destination, category, count(id) AS n_users,
               count(id) / sum(count(id)) OVER (PARTITION BY attribute, country_destination)
                   AS share
        FROM (SELECT DISTINCT attribute, country_destination FROM counted)
        JOIN (SELECT DISTINCT attribute, category FROM counted) USING (attribute)
        LEFT JOIN counted USING (attribute, country_destination, category)
        GROUP BY attribute, country_destination, category
    )
    SELECT *, sum(share) OVER bar - share AS lower_bound, sum(share) OVER bar AS upper_bound
    FROM shares
    WINDOW bar AS (
        PARTITION BY attribute, country_destination
        ORDER BY if(attribute = 'signup_flow', try_cast(category AS INT), 0), category
    )
"""

DESTINATION_SHARES_BY_WEEK = f"""
    WITH dated AS (
        SELECT id, country_destination, week({FIRST_ACTIVE})::INT AS week_first_active
        FROM train_users WHERE week_first_active IS NOT NULL
    ),
    grid AS (
        SELECT *, unnest((SELECT list(DISTINCT week_first_active) FROM dated)) AS week_first_active
        FROM (
            SELECT country_destination, count(*) / (SELECT count(*) FROM dated) AS overall
            FROM dated GROUP BY country_destination
        )
    )
    SELECT week_first_active, country_destination, count(id) AS n_users,
           count(id) / sum(count(id)) OVER (PARTITION BY week_first_active) AS share,
           share / overall AS lift
    FROM grid LEFT JOIN dated USING (week_first_active, country_destination)
    GROUP BY week_first_active, country_destination, overall
"""

SIGNUP_GAP_BY_YEAR = f"""
    SELECT id, active_year,
           row_number() OVER (PARTITION BY active_year ORDER BY id) - 1 AS point_no, gap_days
    FROM ({_GAPS})
"""

SIGNUP_GAP_SUMMARY = f"""
    SELECT active_year, booked, count(*) AS n_users, count(*) FILTER (gap_days = 0) AS n_zero,
           count(*) FILTER (gap_days < 0) AS n_negative,
           count(*) FILTER (gap_days > 0) AS n_positive, min(gap_days) AS min_gap,
           median(gap_days) FILTER (gap_days < 0) AS median_negative_gap
    FROM ({_GAPS}) WHERE gap_days IS NOT NULL
    GROUP BY ALL
"""

EXPLORATION_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, count(*) AS n_rows,
               coalesce(sum({column}), 0)::DOUBLE AS total FROM ({query})"""
    for name, query, column in (
        (
            "population_by_age_and_gender",
            POPULATION_BY_AGE_AND_GENDER,
            "male_thousands",
        ),
        ("activity_medians_by_booked", MEDIANS_BY_BOOKED, "median_minutes"),
        ("activity_medians_by_destination", MEDIANS_BY_DESTINATION, "median_minutes"),
        ("heterogeneity_by_booked", HETEROGENEITY_BY_BOOKED, "n_users"),
        ("heterogeneity_by_destination", HETEROGENEITY_BY_DESTINATION, "n_users"),
        ("attribute_shares_by_destination", ATTRIBUTE_SHARES, "n_users"),
        ("signup_gap_by_year", SIGNUP_GAP_BY_YEAR, "gap_days"),
    )
)
