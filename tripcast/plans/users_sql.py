"""DuckDB SQL queries defining the expected output of the user jobs."""

from tripcast.domain import ENCODED_ATTRIBUTES
from tripcast.functions.constants import to_sql_literals
from tripcast.plans.shared_sql import (
    ALL_USERS,
    BROWSER_GROUP,
    FIRST_ACTIVE,
    PROVIDER_GROUP,
)

_USABLE_AGE = "CASE WHEN age > 14 AND age < 110 THEN least(age, 80) END"

CLEAN_USERS = f"""
    SELECT cohort, id,
           ({FIRST_ACTIVE} - date_account_created)::INT AS time_gap_after_creation,
           week(date_account_created)::INT AS week_created,
           week({FIRST_ACTIVE})::INT AS week_first_active,
           nullif(gender, '-unknown-') AS gender,
           coalesce({_USABLE_AGE}, 34) AS age,
           nullif(signup_method, '-unknown-') AS signup_method,
           signup_flow,
           {", ".join(f"nullif({name}, '-unknown-') AS {name}" for name in ENCODED_ATTRIBUTES[1:])},
           country_destination
    FROM ({ALL_USERS})
"""

IMPUTED_AGES = f"""
    SELECT cohort, id,
           coalesce(usable, (SELECT median({_USABLE_AGE}) FROM train_users), 34) AS age,
           usable IS NULL AS imputed
    FROM (SELECT cohort, id, {_USABLE_AGE} AS usable FROM ({ALL_USERS}))
"""

BROWSER_AND_PROVIDER_GROUPS = f"""
    SELECT cohort, id, {BROWSER_GROUP} AS browser_group, {PROVIDER_GROUP} AS provider_group
    FROM ({ALL_USERS})
"""

USER_CATEGORIES = f"""
    SELECT cohort, id, attribute, attribute_no, coalesce(category, 'nan') AS category
    FROM (
        SELECT cohort, id, unnest([{to_sql_literals(ENCODED_ATTRIBUTES)}]) AS attribute,
               unnest(range(8)) AS attribute_no,
               unnest([{", ".join(ENCODED_ATTRIBUTES[:-1])}, {BROWSER_GROUP}]) AS category
        FROM ({CLEAN_USERS})
    )
"""

CATEGORY_VOCABULARY = f"""
    SELECT attribute, category,
           (row_number() OVER (ORDER BY attribute_no, category) - 1)::INT AS slot,
           count(*) AS n_users
    FROM ({USER_CATEGORIES})
    WHERE cohort = 'train'
    GROUP BY attribute, attribute_no, category
"""

ONE_HOT_NEW_USERS = f"""
    WITH vocabulary AS ({CATEGORY_VOCABULARY})
    SELECT id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
           coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
           (8 - count(slot))::INT AS n_unseen
    FROM ({USER_CATEGORIES}) LEFT JOIN vocabulary USING (attribute, category)
    WHERE cohort = 'test'
    GROUP BY id
"""

LABELS_AND_WEIGHTS = """
    SELECT id, country_destination,
           (dense_rank() OVER (ORDER BY country_destination) - 1)::INT AS label,
           count(*) OVER () / count(DISTINCT country_destination) OVER ()
               / count(*) OVER (PARTITION BY country_destination) AS class_weight
    FROM train_users
"""
