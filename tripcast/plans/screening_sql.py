"""DuckDB SQL reference queries for the column screening and feature drift jobs."""

from tripcast.plans.features_sql import FILLED_FEATURE_CTES

COLUMN_ASSOCIATIONS = """
    WITH screened AS (
        SELECT unnest(['gender', 'signup_method', 'signup_flow', 'language', 'affiliate_channel',
                       'affiliate_provider', 'first_affiliate_tracked', 'signup_app',
                       'first_device_type', 'first_browser', 'action', 'action_type',
                       'action_detail', 'device_type']) AS column_name
    ),
    observations AS (
        SELECT DISTINCT id, column_name, category, unnest(['destination', 'booked']) AS outcome,
               unnest([country_destination, (country_destination <> 'NDF')::VARCHAR]) AS cohort
        FROM (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM train_users LEFT JOIN sessions ON user_id = id)
            ON COLUMNS(* EXCLUDE (id, country_destination)) INTO NAME column_name VALUE category
        )
        SEMI JOIN screened USING (column_name)
    ),
    cells AS (
        SELECT column_name, outcome, category, cohort, category_total, coalesce(n, 0) AS seen,
               category_total * cohort_total / sum(n) OVER (PARTITION BY column_name, outcome)
                   AS expected
        FROM (SELECT column_name, outcome, category, count(*) AS category_total
              FROM observations GROUP BY ALL)
        JOIN (SELECT column_name, outcome, cohort, count(*) AS cohort_total
              FROM observations GROUP BY ALL) USING (column_name, outcome)
        LEFT JOIN (SELECT column_name, outcome, category, cohort, count(*) AS n
                   FROM observations GROUP BY ALL) USING (column_name, outcome, category, cohort)
    )
    SELECT column_name, outcome, coalesce(sum(seen), 0)::BIGINT AS n_observations,
           count(DISTINCT category) AS n_values, count(DISTINCT cohort)::INT AS n_groups,
           max(category_total) / sum(seen) AS top_share,
           if(least(n_values, n_groups) > 1, sum(pow(seen - expected, 2) / expected), NULL)
               AS chi_square,
           sqrt(chi_square / (n_observations * (least(n_values, n_groups) - 1))) AS cramers_v
    FROM (SELECT column_name, unnest(['destination', 'booked']) AS outcome FROM screened)
    LEFT JOIN cells USING (column_name, outcome)
    GROUP BY column_name, outcome
"""


def _exceeds(left: str, right: str) -> str:
    return f"{left} - {right} > 1e-9 * greatest(1, abs({left}), abs({right}))"


INPUT_DRIFT = f"""{FILLED_FEATURE_CTES},
    ranges AS (
        SELECT model_name, feature, min(x) AS low, max(x) AS high
        FROM filled WHERE block <> 'one_hot' GROUP BY ALL HAVING low < high
    ),
    samples AS (
        SELECT model_name, feature, 0 AS is_new, x FROM filled
        UNION ALL
        SELECT model_name, feature, 1, coalesce(feature_value, 0)
        FROM (SELECT DISTINCT cohort, model_name, id FROM routed WHERE cohort = 'test')
        JOIN ranges USING (model_name)
        LEFT JOIN routed USING (cohort, model_name, id, feature)
    ),
    steps AS (
        SELECT *, lead(x) OVER ascending AS later,
               sum(1 - is_new) OVER ascending / sum(1 - is_new) OVER sample
                   - sum(is_new) OVER ascending / nullif(sum(is_new) OVER sample, 0) AS gap
        FROM samples JOIN ranges USING (model_name, feature)
        WINDOW sample AS (PARTITION BY model_name, feature), ascending AS (sample ORDER BY x)
    )
    SELECT model_name, feature, sum(1 - is_new)::BIGINT AS n_train, sum(is_new)::BIGINT AS n_test,
           avg(x) FILTER (is_new = 0) AS train_mean, avg(x) FILTER (is_new = 1) AS test_mean,
           max(abs(gap)) FILTER (later IS NULL OR {_exceeds("later", "x")}) AS distance,
           count(*) FILTER (is_new = 1 AND ({_exceeds("low", "x")} OR {_exceeds("x", "high")}))
               AS n_outside
    FROM steps GROUP BY model_name, feature
"""
