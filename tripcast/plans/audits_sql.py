"""DuckDB reference queries for the data quality audits."""

from tripcast.plans.shared_sql import (
    ALL_USERS,
    BOOKED,
    BROWSER_GROUP,
    DEVICE_CLASS,
    FIRST_ACTIVE,
    PROVIDER_GROUP,
)
from tripcast.plans.users_sql import USER_CATEGORIES

_USER_QUALITY_CHECKS = {
    "age_out_of_range": "(age <= 14 OR age >= 110) AND NOT isnan(age)",
    "created_missing": "date_account_created IS NULL",
    "first_active_unreadable": "seen IS NULL",
    "active_after_created": "seen > date_account_created",
    "booked_before_active": "date_first_booking < seen",
    "wrong_side_of_split": "if(cohort = 'train', seen >= '2014-07-01', seen < '2014-07-01')",
    "label_booking_mismatch": """cohort = 'train' AND if(country_destination = 'NDF',
        date_first_booking IS NOT NULL, date_first_booking IS NULL)""",
    "id_in_both": "id IN (SELECT id FROM train_users INTERSECT SELECT id FROM test_users)",
}

USER_FINDINGS = (
    f"WITH people AS (SELECT *, {FIRST_ACTIVE} AS seen FROM ({ALL_USERS})) "
    + (
        " UNION ALL ".join(
            f"SELECT cohort, id, '{name}' AS finding FROM people WHERE {condition}"
            for name, condition in _USER_QUALITY_CHECKS.items()
        )
    )
)

_HAS_USER = "coalesce(user_id NOT IN ('-unknown-', 'untracked'), false)"
_EVENT_QUALITY_CHECKS = {
    "all_rows": "FROM sessions",
    "no_user": f"FROM sessions WHERE NOT {_HAS_USER}",
    "unknown_user": f"FROM sessions ANTI JOIN ({ALL_USERS}) ON user_id = id WHERE {_HAS_USER}",
    "no_duration": "FROM sessions WHERE secs_elapsed IS NULL",
    "unlisted_device": f"FROM sessions WHERE device_type IS NOT NULL AND {DEVICE_CLASS} IS NULL",
    "placeholder": """FROM sessions
        WHERE list_has_any([action, action_type, action_detail], ['-unknown-', 'untracked'])""",
    "repeated": "FROM sessions EXCEPT ALL SELECT DISTINCT * FROM sessions",
    "usable": f"FROM sessions WHERE {_HAS_USER} AND secs_elapsed IS NOT NULL",
}

EVENT_FINDINGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS finding, count(*) AS n_rows, count(DISTINCT user_id) AS n_user_ids,
               count(*) / (SELECT nullif(count(*), 0) FROM sessions) AS share
        FROM ({subquery})"""
    for name, subquery in _EVENT_QUALITY_CHECKS.items()
)

UNLISTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, {name} AS raw_value, count(*) AS n_rows,
               count(*) / (SELECT count(*) FROM ({subquery})) AS share
        FROM ({subquery}) WHERE {name} <> '-unknown-' AND {recode_expr} IS NULL
        GROUP BY {name}"""
    for name, recode_expr, subquery in (
        ("device_type", DEVICE_CLASS, "FROM sessions"),
        ("first_browser", BROWSER_GROUP, ALL_USERS),
        ("affiliate_provider", PROVIDER_GROUP, ALL_USERS),
    )
)

CATEGORY_SHIFT = f"""
    SELECT attribute, category, count(*) FILTER (cohort = 'train') AS n_train,
           count(*) FILTER (cohort = 'test') AS n_test,
           n_train / (SELECT nullif(count(*), 0) FROM train_users) AS train_share,
           n_test / (SELECT nullif(count(*), 0) FROM test_users) AS test_share,
           n_train = 0 AS unseen
    FROM ({USER_CATEGORIES})
    GROUP BY attribute, category
"""

COVERAGE_BY_MONTH = f"""
    WITH people AS (
        SELECT cohort, coalesce(strftime({FIRST_ACTIVE}, '%Y-%m'), 'nan') AS active_month,
               EXISTS (FROM sessions WHERE user_id = id) AS logged,
               EXISTS (FROM sessions WHERE user_id = id AND secs_elapsed IS NOT NULL) AS active,
               {BOOKED} = 1 AS booked
        FROM ({ALL_USERS})
    )
    SELECT cohort, active_month, count(*) AS n_users, count(*) FILTER (logged) AS n_logged,
           count(*) FILTER (active) AS n_active, n_active / n_users AS active_share,
           if(cohort = 'train', count(*) FILTER (booked), NULL) AS n_booked,
           if(cohort = 'train', count(*) FILTER (booked AND active), NULL) AS n_active_booked
    FROM people
    GROUP BY cohort, active_month
"""
