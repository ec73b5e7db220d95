"""DuckDB reference queries for the :mod:`halfstar.plans.evaluation` jobs that can be expressed in SQL."""

from halfstar.plans.inputs_sql import (
    EVENTS,
    HISTORY_MODEL,
    PREPARED,
    RMSE,
    fit,
    single_fit_sql,
    score,
)
from halfstar.plans.recommendation_sql import BEST_UNSEEN_MOVIES

_SCORED_EVENTS = f"{HISTORY_MODEL}, {EVENTS}, {score(single_fit_sql('rated_events'))}"

FEED_ERRORS = f"""
WITH {_SCORED_EVENTS}, errors AS (
    SELECT 'mean' AS method, sqrt(avg((rating - mu) ^ 2)) AS rmse, count(mu) AS n_scored FROM scored
    UNION ALL SELECT 'full', {RMSE}, count(prediction) FROM scored
), counted AS (SELECT *, (SELECT count(*) FROM all_events) AS n_total FROM errors)
SELECT method, rmse, if(n_scored = n_total, rmse, NULL) AS strict_rmse, n_scored, n_total FROM counted
"""

ERROR_BY_SUPPORT = f"""
WITH {_SCORED_EVENTS}
SELECT coalesce(CAST(10 ^ floor(log10(n_item + 0.5)) AS BIGINT), 0) AS item_support,
       coalesce(CAST(10 ^ floor(log10(n_user + 0.5)) AS BIGINT), 0) AS user_support,
       count(*) AS n_total, count(prediction) AS n_scored, avg(rating - prediction) AS mean_error, {RMSE} AS rmse
FROM scored GROUP BY item_support, user_support
"""

CALIBRATION_BANDS = f"""
WITH {_SCORED_EVENTS}
SELECT floor(prediction * 2 + 0.5) / 2 AS band, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {RMSE} AS rmse
FROM scored WHERE prediction IS NOT NULL GROUP BY band
"""

YEARLY_BACKTEST_ERRORS = f"""
WITH {PREPARED}, dated AS (SELECT * FROM {single_fit_sql("history")} WHERE ts IS NOT NULL),
targets AS (SELECT DISTINCT year_rated AS target FROM dated),
{fit("(SELECT * REPLACE (target AS fit) FROM dated JOIN targets ON year_rated < target)")},
{score("(SELECT * REPLACE (year_rated AS fit) FROM dated)")}
SELECT year_rated, n_train, count(*) AS n_total, count(prediction) AS n_scored, {RMSE} AS rmse
FROM scored WHERE n_train IS NOT NULL GROUP BY year_rated, n_train
"""

_PREDICTORS = "['year_rated', 'item_age', 'rating_lag', 'genres', 'none']"


def _per_predictor_sql(relation: str) -> str:
    levels = "[CAST(year_rated AS VARCHAR), CAST(item_age AS VARCHAR), CAST(rating_lag AS VARCHAR), genres, NULL]"
    unnest_exprs = f"unnest({_PREDICTORS}) AS fit, unnest({levels}) AS third"
    return f"(SELECT * EXCLUDE (fit, third), {unnest_exprs} FROM {single_fit_sql(relation)})"


THIRD_PREDICTOR_ERRORS = f"""
WITH {PREPARED}, {EVENTS}, {fit(_per_predictor_sql("history"))}, {score(_per_predictor_sql("rated_events"))}, predicted AS (
    SELECT fit, rating, mu + b_item + b_user + if(fit = 'none', 0, coalesce(b_third, 0)) AS prediction FROM scored
)
SELECT predictor, (SELECT count(*) FROM thirds WHERE fit = predictor AND fit <> 'none') AS n_levels,
       {RMSE} AS rmse, count(prediction) AS n_scored
FROM (SELECT unnest({_PREDICTORS}) AS predictor) LEFT JOIN predicted ON fit = predictor GROUP BY predictor
"""

EFFECT_GAINS = f"""
WITH {_SCORED_EVENTS}, steps AS (
    SELECT user_id, unnest(['item', 'user', 'age']) AS term,
           (rating - unnest([mu, mu + b_item, mu + b_item + b_user])) ^ 2
           - (rating - unnest([mu + b_item, mu + b_item + b_user, prediction])) ^ 2 AS gain
    FROM scored WHERE prediction IS NOT NULL
), clusters AS (
    SELECT term, count(*) AS n, sum(gain) AS total, sum(gain - mean) AS excess
    FROM (SELECT *, avg(gain) OVER (PARTITION BY term) AS mean FROM steps) GROUP BY term, user_id
)
SELECT term, CAST(sum(n) AS BIGINT) AS n_scored, sum(total) / n_scored AS mse_gain,
       sqrt(sum(excess ^ 2)) / n_scored AS std_error, mse_gain / nullif(std_error, 0) AS z_value
FROM clusters GROUP BY term
"""

_MOST_SEEN_MOVIES = """
WITH offers AS (
    SELECT item_id, count(DISTINCT user_id) AS audience FROM ratings SEMI JOIN movies USING (item_id)
    GROUP BY item_id HAVING bool_or(isfinite(rating))
), users AS (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL AND isfinite(rating))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY audience DESC, item_id) AS place, item_id
FROM (FROM users, offers) ANTI JOIN ratings USING (user_id, item_id) QUALIFY place <= 10
"""


def _hit_rates_sql(method: str, recommendations_sql: str) -> str:
    return f"""(
WITH lists AS ({recommendations_sql}), liked AS (
    SELECT user_id, item_id FROM rating_feed WHERE rating BETWEEN 4 AND 5 AND item_id IS NOT NULL
    EXCEPT SELECT user_id, item_id FROM ratings
), judged AS (
    SELECT user_id, place, row_number() OVER (PARTITION BY user_id) AS best_place
    FROM liked LEFT JOIN lists USING (user_id, item_id) WHERE user_id IN (SELECT user_id FROM lists)
), per_user AS (
    SELECT count(place) / count(*) AS recall,
           coalesce(sum(1 / log2(place + 1)), 0) / sum(1 / log2(best_place + 1)) FILTER (best_place <= 10) AS ndcg
    FROM judged GROUP BY user_id
)
SELECT '{method}' AS method, count(*) AS n_users, avg(if(recall > 0, 1, 0)) AS hit_rate, avg(recall) AS recall,
       avg(ndcg) AS ndcg
FROM per_user
)"""


RECOMMENDATION_HIT_RATES = f"""
{_hit_rates_sql("additive", BEST_UNSEEN_MOVIES)} UNION ALL {_hit_rates_sql("popular", _MOST_SEEN_MOVIES)}
"""
