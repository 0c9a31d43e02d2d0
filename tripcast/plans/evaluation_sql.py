"""DuckDB reference queries for the jobs that blend, rank and evaluate class probabilities."""

from tripcast.plans.shared_sql import CLASS_NAMES, CLASSES, FIRST_ACTIVE

_SCORES = """
    SELECT id, model_name, label, unnest(range(12)) AS class_index, unnest(scores) AS score
    FROM class_scores
    WHERE len(scores) = 12 AND list_count(scores) = 12 AND NOT isnan(list_max(scores))
"""

_PAIRED_SCORES = f"""
    SELECT id, base.label, class_index, base.score AS base, extra.score AS extra
    FROM (FROM ({_SCORES}) WHERE model_name = 'no_session') AS base
    LEFT JOIN (FROM ({_SCORES}) WHERE model_name = 'session') AS extra USING (id, class_index)
"""

_BLEND = f"""
    SELECT *, coalesce(base / 2 + extra / 2, base) AS score, extra IS NOT NULL AS blended
    FROM ({_PAIRED_SCORES})
"""


def _discounted_gain(k: int | str) -> str:
    return f"if(true_rank <= {k}, 1 / log2(true_rank + 1), 0)"


def _grade_scores(scores_sql: str, keys: str) -> str:
    """Build a query for the true class's row per ``keys``, with its rank and the prediction.

    ``scores_sql`` must return scores in long format.
    """
    return f"""
        SELECT *,
            first(class_index) OVER (PARTITION BY {keys} ORDER BY score DESC, class_index)
                AS prediction,
            row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, class_index DESC)::INT
                AS true_rank
        FROM ({scores_sql})
        QUALIFY class_index = label
    """


_GRADED_SCORES = _grade_scores(_SCORES, "id, model_name")

BLENDED_PROBABILITIES = f"""
    SELECT id, {CLASS_NAMES}[class_index + 1] AS country, score AS probability, blended
    FROM ({_BLEND})
"""

BLENDED_PREDICTIONS = f"""{BLENDED_PROBABILITIES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, class_index) = 1
"""

PREDICTION_FILE = f"SELECT id, country FROM ({BLENDED_PREDICTIONS})"

RANKED_DESTINATIONS = f"""
    SELECT id, model_name, row_number() OVER best_first::INT AS place,
           {CLASS_NAMES}[class_index + 1] AS country, score
    FROM ({_SCORES})
    WINDOW best_first AS (PARTITION BY id, model_name ORDER BY score DESC, class_index DESC)
    QUALIFY place <= 5
"""

USER_DCG = f"""
    SELECT id, model_name, true_rank, {_discounted_gain(4)} AS dcg_4, {_discounted_gain(5)} AS dcg_5 FROM ({_GRADED_SCORES})
"""

NDCG = f"""
    SELECT model_name, k, count(*) AS n_users, avg({_discounted_gain("k")}) AS ndcg
    FROM (SELECT *, unnest([4, 5]) AS k FROM ({_GRADED_SCORES}))
    GROUP BY ALL
"""

GRADED_DCG = f"""
    SELECT id, k, sum(if(place <= k, gain / log2(place + 1), 0)) AS dcg,
           sum(if(best_place <= k, gain / log2(best_place + 1), 0)) AS ideal_dcg,
           dcg / nullif(ideal_dcg, 0) AS ndcg
    FROM (
        SELECT id, unnest([1, 4, 10, 20]) AS k, pow(2, extra) - 1 AS gain,
               row_number() OVER (PARTITION BY id ORDER BY base DESC, class_index DESC) AS place,
               row_number() OVER (PARTITION BY id ORDER BY extra DESC) AS best_place
        FROM ({_PAIRED_SCORES}) WHERE extra IS NOT NULL
    )
    GROUP BY id, k
"""


def _confusion(models_sql: str) -> str:
    return f"""
        SELECT model_name, pair, count(id) AS n_users
        FROM (SELECT model_name, unnest(range(144)) AS pair FROM ({models_sql}))
        LEFT JOIN (SELECT *, 12 * label + prediction AS pair FROM ({_GRADED_SCORES}))
            USING (model_name, pair)
        GROUP BY ALL
    """


CONFUSION_MATRIX = f"""
    SELECT model_name, {CLASS_NAMES}[pair // 12 + 1] AS actual,
           {CLASS_NAMES}[pair % 12 + 1] AS predicted, n_users
    FROM ({_confusion(f"SELECT DISTINCT model_name FROM ({_GRADED_SCORES})")})
"""

ACCURACIES = f"""
    SELECT model_name, sum(size)::BIGINT AS n_users, count(*)::INT AS n_classes,
           sum(hits) / sum(size) AS accuracy, avg(hits / size) AS balanced,
           (balanced - 1 / n_classes) / nullif(1 - 1 / n_classes, 0) AS adjusted
    FROM (
        SELECT model_name, label, count(*) AS size, count(*) FILTER (prediction = label) AS hits
        FROM ({_GRADED_SCORES}) GROUP BY ALL
    )
    GROUP BY model_name
"""

_RUNS = (
    "SELECT unnest([1, 2]) AS run_no, unnest(['no_session', 'session']) AS model_name"
)

VALIDATION_LOG = f"""
    SELECT run_no, model_name, coalesce(n_users, 0) AS n_users, confusion,
           adjusted AS adjusted_score
    FROM ({_RUNS})
    JOIN (
        SELECT model_name, list(n_users ORDER BY pair) AS confusion
        FROM ({_confusion(_RUNS)}) GROUP BY model_name
    ) USING (model_name)
    LEFT JOIN ({ACCURACIES}) USING (model_name)
"""

MODEL_QUALITY = f"""
    SELECT model_name, {CLASS_NAMES}[label + 1] AS country, count(*) AS n_users,
           count(*) FILTER (prediction = label) AS n_correct, n_correct / n_users AS recall,
           avg({_discounted_gain(5)}) AS ndcg_5
    FROM ({_GRADED_SCORES})
    GROUP BY model_name, label
"""

DESTINATION_QUALITY = f"""
    SELECT country, count(*) FILTER (label = c.class_index) AS n_actual,
           count(*) FILTER (prediction = c.class_index) AS n_predicted,
           count(*) FILTER (prediction = label) AS n_correct,
           n_correct / nullif(n_actual, 0) AS recall,
           n_correct / nullif(n_predicted, 0) AS hit_precision,
           avg({_discounted_gain(5)}) FILTER (label = c.class_index) AS ndcg_5
    FROM ({CLASSES}) AS c
    LEFT JOIN ({_grade_scores(_BLEND, "id")}) ON c.class_index IN (label, prediction)
    GROUP BY country
"""

_SWEEP = f"""
    SELECT *, coalesce((1 - session_weight) * base + session_weight * extra, base) AS score
    FROM (SELECT *, unnest(range(9)) / 8 AS session_weight FROM ({_PAIRED_SCORES}))
"""

BLEND_WEIGHT_SWEEP = f"""
    SELECT session_weight, count(*) AS n_users, avg((prediction = label)::INT) AS accuracy,
           avg({_discounted_gain(5)}) AS ndcg_5
    FROM ({_grade_scores(_SWEEP, "id, session_weight")})
    GROUP BY session_weight
"""

PRIOR_RANKING = f"""
    WITH people AS (
        SELECT country_destination AS country,
               coalesce({FIRST_ACTIVE} >= '2014-05-01', false) AS held
        FROM train_users
    ),
    ranking AS (
        SELECT row_number() OVER (ORDER BY count(*) FILTER (NOT held) DESC, class_index DESC)::INT
                   AS place,
               country, count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_held
        FROM ({CLASSES}) LEFT JOIN people USING (country)
        GROUP BY class_index, country
    )
    SELECT *, sum(n_held / log2(place + 1)) OVER (ORDER BY place)
                  / nullif(sum(n_held) OVER (), 0) AS ndcg_at_place
    FROM ranking
"""
