"""DuckDB reference queries for the SQL-expressible :mod:`halfstar.plans.training` jobs, with a full fit per setting."""

from halfstar.plans.inputs_sql import (
    EVENTS,
    HISTORY_MODEL,
    PREPARED,
    RMSE,
    SPLIT,
    fit,
    single_fit_sql,
    score,
    terms,
)


def _per_setting_sql(table: str, condition: str = "true") -> str:
    return f"(SELECT s.*, user_id, item_id, rating, item_age AS third FROM {table} JOIN settings s ON {condition})"


VALIDATION_ERROR = f"""
WITH {SPLIT}, {fit(single_fit_sql("train"))}, {score(single_fit_sql("validation"))}
SELECT CAST(4.5 AS DOUBLE) AS penalty, (SELECT mu FROM means) AS mu, {RMSE} AS rmse,
       count(prediction) AS n_scored, count(*) AS n_total
FROM scored
"""

NESTED_MODEL_ERRORS = f"""
WITH {SPLIT}, {fit(single_fit_sql("train", 0))}, {score(single_fit_sql("test"))}, nested AS (
    SELECT rating, unnest([1, 2, 3, 4]) AS model,
           unnest([mu, mu + b_item, mu + b_item + b_user, prediction]) AS prediction
    FROM scored
), methods AS (
    SELECT unnest([1, 2, 3, 4]) AS model,
           unnest(['mean', 'mean + item', 'mean + item + user', 'mean + item + user + age']) AS method
)
SELECT model, method, {RMSE} AS rmse, count(prediction) AS n_scored, count(rating) AS n_total
FROM methods LEFT JOIN nested USING (model) GROUP BY model, method
"""

_CURVE = f"""{SPLIT},
settings AS (SELECT range AS fit, range / 4 AS p1, range / 4 AS p2, range / 4 AS p3 FROM range(41)),
{fit(_per_setting_sql("train"))}, {score(_per_setting_sql("test"))},
curve AS (
    SELECT s.p1 AS penalty, {RMSE} AS rmse, count(prediction) AS n_scored
    FROM settings s LEFT JOIN scored USING (fit) GROUP BY s.p1
),
best AS (SELECT * FROM curve WHERE rmse IS NOT NULL ORDER BY round(rmse, 13), penalty LIMIT 1)"""

TUNING_CURVE = f"WITH {_CURVE} SELECT *, penalty IN (SELECT penalty FROM best) AS is_best FROM curve"

TUNED_MODEL_ERRORS = f"""
WITH {_CURVE}, chosen AS (SELECT coalesce((SELECT penalty FROM best), 4.5) AS penalty),
refit_rows AS (SELECT *, (SELECT penalty FROM chosen) AS penalty FROM development WHERE isfinite(rating)),
{fit(single_fit_sql("refit_rows", "penalty"), "final_")}, {score(single_fit_sql("validation"), "final_")}
SELECT (SELECT penalty FROM chosen) AS penalty, (SELECT rmse FROM best) AS test_rmse, {RMSE} AS validation_rmse,
       count(prediction) AS n_scored
FROM final_scored
"""

CROSS_VALIDATION_ERRORS = f"""
WITH {PREPARED},
folded AS (SELECT *, CAST('0x' || left(md5('1:' || rating_id), 8) AS BIGINT) % 5 AS fold FROM history),
settings AS (SELECT range AS fit, (range // 5) / 4 AS p1, p1 AS p2, p1 AS p3 FROM range(205)),
{fit(_per_setting_sql("folded", "fold <> fit % 5"))}, {score(_per_setting_sql("folded", "fold = fit % 5"))},
errors AS (SELECT fit, {RMSE} AS rmse, count(prediction) AS n FROM scored GROUP BY fit)
SELECT p1 AS penalty, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_scored
FROM settings LEFT JOIN errors USING (fit) GROUP BY p1
"""

SEPARATE_PENALTY_ERRORS = f"""
WITH {PREPARED}, {EVENTS}, settings AS (
    SELECT range AS fit, p[range // 16 + 1] AS p1, p[range // 4 % 4 + 1] AS p2, p[range % 4 + 1] AS p3
    FROM (SELECT range, CAST([0, 2, 4.5, 10] AS DOUBLE[]) AS p FROM range(64))
),
{fit(_per_setting_sql("history"))}, {score(_per_setting_sql("rated_events"))}
SELECT s.p1 AS item_penalty, s.p2 AS user_penalty, s.p3 AS age_penalty, {RMSE} AS rmse, count(prediction) AS n_scored
FROM settings s LEFT JOIN scored USING (fit) GROUP BY s.p1, s.p2, s.p3
"""

MODEL_TERMS = f"WITH {HISTORY_MODEL} SELECT * FROM {terms()}"

REFRESHED_MODEL_TERMS = f"""
WITH {HISTORY_MODEL}, {EVENTS}, together AS (
    SELECT user_id, item_id, item_age, rating FROM history
    UNION ALL SELECT user_id, item_id, item_age, rating FROM rated_events
), {fit(single_fit_sql("together"), "new_")}
SELECT n.*, o.effect AS old_effect
FROM {terms("new_")} n LEFT JOIN {terms()} o ON n.term = o.term AND n.key_value IS NOT DISTINCT FROM o.key_value
"""
