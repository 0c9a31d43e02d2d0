"""DuckDB SQL reference queries for the feature table jobs."""

from tripcast.domain import USER_ATTRIBUTES
from tripcast.plans.activity_sql import ACTIVITY_FEATURES, CELL_VOCABULARY
from tripcast.plans.users_sql import CATEGORY_VOCABULARY, CLEAN_USERS, USER_CATEGORIES

_NULLABLE_COLUMNS = (
    *USER_ATTRIBUTES,
    "time_gap_after_creation",
    "week_created",
    "week_first_active",
)

# The "features" CTE holds both cohorts' features in long format. The "routed" CTE repeats each
# row once per model that uses it.
FEATURE_CTES = f"""
    WITH activity AS ({ACTIVITY_FEATURES}),
    people AS (
        SELECT *, (n_filled IS NOT NULL)::INT AS sessions,
               {" + ".join(f"({name} IS NULL)::INT" for name in _NULLABLE_COLUMNS)} AS user_nulls,
               ((SELECT 6 + coalesce(sum(n_columns), 0) FROM ({CELL_VOCABULARY}))
                   - coalesce(n_filled, 0))::INT AS activity_nulls
        FROM ({CLEAN_USERS})
        LEFT JOIN (SELECT id, count(*) AS n_filled FROM activity GROUP BY id) USING (id)
    ),
    entries AS (
        SELECT cohort, id,
               unnest(['date', 'date', 'date', 'numeric', 'numeric', 'numeric']) AS block,
               unnest(['time_gap_after_creation', 'week_created', 'week_first_active',
                       'age', 'signup_flow', 'NANs']) AS feature,
               unnest([time_gap_after_creation, week_created, week_first_active,
                       age, signup_flow, user_nulls + activity_nulls]) AS feature_value
        FROM people
        UNION ALL
        SELECT cohort, id, 'one_hot', attribute || '=' || category, 1
        FROM ({USER_CATEGORIES}) JOIN ({CATEGORY_VOCABULARY}) USING (attribute, category)
        UNION ALL
        SELECT cohort, id, 'activity', feature, feature_value FROM people JOIN activity USING (id)
    ),
    features AS (
        SELECT cohort, id, country_destination, sessions, block, feature, feature_value
        FROM people JOIN entries USING (cohort, id)
        WHERE feature_value IS NOT NULL
    ),
    routed AS (
        SELECT 'no_session' AS model_name, * FROM features WHERE block <> 'activity'
        UNION ALL
        SELECT 'session', * FROM features WHERE block <> 'date' AND sessions = 1
    )
"""

# Adds the "filled" CTE: one row per model, training user and feature in that model's blocks,
# with missing values filled with 0.
FILLED_FEATURE_CTES = f"""{FEATURE_CTES},
    filled AS (
        SELECT model_name, id, block, feature, feature_value IS NOT NULL AS listed,
               coalesce(feature_value, 0) AS x
        FROM (SELECT DISTINCT cohort, model_name, id FROM routed WHERE cohort = 'train')
        JOIN (SELECT DISTINCT cohort, block, feature FROM features) USING (cohort)
        LEFT JOIN routed USING (cohort, model_name, id, block, feature)
        WHERE block <> if(model_name = 'session', 'date', 'activity')
    )
"""

MISSING_COUNTS = f"""{FEATURE_CTES}
    SELECT id, user_nulls, activity_nulls, user_nulls + activity_nulls AS nans
    FROM people WHERE cohort = 'train'
"""

TRAIN_FEATURES = f"""{FEATURE_CTES}
    SELECT * EXCLUDE (cohort) FROM features WHERE cohort = 'train'
"""

SCORING_FEATURES = f"""{FEATURE_CTES}
    SELECT * EXCLUDE (cohort, country_destination) FROM features WHERE cohort = 'test'
"""

ROUTED_FEATURE_TOTALS = f"""{FEATURE_CTES}
    SELECT cohort, model_name, feature, n_users, sum(feature_value) AS total
    FROM routed
    JOIN (SELECT cohort, model_name, count(DISTINCT id) AS n_users FROM routed GROUP BY ALL)
        USING (cohort, model_name)
    GROUP BY ALL
"""

FEATURE_VARIANCES = f"""{FILLED_FEATURE_CTES}
    SELECT model_name, feature, if(min(x) < max(x), var_pop(x), 0) AS feature_variance,
           min(x) < max(x) AS kept
    FROM filled GROUP BY model_name, feature
"""

SCORING_VECTORS = f"""{FILLED_FEATURE_CTES},
    layouts AS (
        SELECT model_name, feature,
               list_position(['date', 'numeric', 'one_hot', 'activity'], block) AS block_no
        FROM filled GROUP BY model_name, block, feature HAVING min(x) < max(x)
    )
    SELECT id, model_name, list(coalesce(feature_value, 0) ORDER BY block_no, feature) AS features
    FROM (SELECT DISTINCT cohort, model_name, id FROM routed WHERE cohort = 'test')
    JOIN layouts USING (model_name)
    LEFT JOIN routed USING (cohort, model_name, id, feature)
    GROUP BY id, model_name
"""

ROBUST_SCALED_FEATURES = f"""{FILLED_FEATURE_CTES},
    quantiles AS (
        SELECT model_name, feature, quantile_cont(x, [0.001, 0.009, 0.1, 0.5, 0.9]::DOUBLE[]) AS q
        FROM filled WHERE model_name = 'no_session' GROUP BY ALL
    )
    SELECT id, feature, (x - q[4]) / if(q[2] - q[1] < 1e-9, 1, q[2] - q[1]) AS scaled,
           (x - q[4]) / if(q[5] - q[3] < 1e-9, 1, q[5] - q[3]) AS scaled_wide
    FROM filled JOIN quantiles USING (model_name, feature)
    WHERE x <> q[4]
"""

MINMAX_SCALED_FEATURES = f"""{FILLED_FEATURE_CTES}
    SELECT id, feature, min(x) OVER column_of AS feature_min, max(x) OVER column_of AS feature_max,
           coalesce((x - feature_min) / nullif(feature_max - feature_min, 0), 0) AS scaled
    FROM filled
    WHERE model_name = 'session'
    WINDOW column_of AS (PARTITION BY feature)
    QUALIFY listed
"""
