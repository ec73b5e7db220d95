"""DuckDB reference queries for the SQL-expressible :mod:`halfstar.plans.screening` jobs."""

from halfstar.plans.inputs_sql import (
    PREPARED,
    SPLIT,
    histogram_sql,
    fit,
    single_fit_sql,
    terms,
)

MEAN_RATING_BY_TIME = f"""
WITH {PREPARED}
SELECT 'all' AS dimension, CAST(NULL AS INTEGER) AS key_value, count(*) AS n, avg(rating) AS mean_rating FROM history
UNION ALL SELECT 'year_rated', year_rated, count(*), avg(rating) FROM history GROUP BY year_rated
UNION ALL SELECT 'item_age', item_age, count(*), avg(rating) FROM history GROUP BY item_age
UNION ALL SELECT 'rating_lag', rating_lag, count(*), avg(rating) FROM history GROUP BY rating_lag
"""

RATINGS_WITH_ITEM_STATS = f"""
WITH {PREPARED}
SELECT rating_id, user_id, item_id, rating, item_age, count(*) OVER item AS n,
       avg(rating) FILTER (isfinite(rating)) OVER item AS mean_rating
FROM prepared WHERE item_age > 25 AND item_age < 70 WINDOW item AS (PARTITION BY item_id)
"""

FEATURE_CORRELATIONS = f"""
WITH {PREPARED}, points AS (
    SELECT [rating, item_age, year_rated, rating_lag, count(*) OVER item, avg(rating) OVER item] AS v
    FROM history WHERE item_age > 25 AND item_age < 70 WINDOW item AS (PARTITION BY item_id)
), variables AS (
    SELECT unnest(range(1, 7)) AS i,
           unnest(['rating', 'item_age', 'year_rated', 'rating_lag', 'item_n', 'item_mean']) AS name
)
SELECT a.name AS col_x, b.name AS col_y, count(v) AS n,
       if(min(v[a.i]) < max(v[a.i]) AND min(v[b.i]) < max(v[b.i]), corr(v[a.i], v[b.i]), NULL) AS r
FROM variables a JOIN variables b ON true LEFT JOIN points ON v[a.i] + v[b.i] IS NOT NULL GROUP BY a.name, b.name
"""

ITEM_RATING_TRENDS = f"""
WITH {PREPARED}, lines AS (
    SELECT item_id, count(*) AS n, count(DISTINCT year_rated) > 1 AS spans, count(DISTINCT rating) > 1 AS varies,
           regr_slope(rating, year_rated) AS b, regr_r2(rating, year_rated) AS r2,
           var_pop(rating) / var_pop(year_rated) AS ratio
    FROM history WHERE item_id IS NOT NULL AND ts IS NOT NULL GROUP BY item_id HAVING n >= 100
)
SELECT item_id, n, if(spans, if(varies, b, 0), NULL) AS slope,
       if(spans, if(varies, sqrt(greatest(1 - r2, 0) * ratio / (n - 2)), 0), NULL) AS std_error,
       if(spans AND varies, r2, NULL) AS r_squared
FROM lines
"""

_UNPENALISED = f"""{PREPARED}, {fit(single_fit_sql("history", 0))}, {fit(single_fit_sql("history", 0, "year_rated"), "year_")},
effects AS (SELECT * FROM {terms()} UNION ALL SELECT 'year', third, n_third, b_third FROM year_thirds)"""

UNPENALISED_EFFECTS = f"WITH {_UNPENALISED} SELECT * FROM effects"

EFFECT_HISTOGRAMS = f"""
WITH {_UNPENALISED}, points AS (SELECT term AS series, effect AS x FROM effects WHERE term <> 'mu'),
{histogram_sql("points", 10, 1e-9)}
SELECT series AS term, bin, lo, hi, n FROM bars
"""

YEARLY_MEANS_AND_EFFECTS = f"""
WITH {SPLIT}, {fit(single_fit_sql("train", 0, "year_rated"))}, by_year AS (
    SELECT year_rated, count(*) AS n, avg(rating) AS mean_rating FROM development WHERE isfinite(rating) GROUP BY ALL
)
SELECT y.*, coalesce(n_third, 0) AS n_train, b_third AS b_year
FROM by_year y LEFT JOIN thirds ON third IS NOT DISTINCT FROM year_rated
"""

AGE_MEANS_AND_EFFECTS = f"""
WITH {SPLIT}, {fit(single_fit_sql("train", 0))}, points AS (
    SELECT item_age, rating, avg(rating) OVER (PARTITION BY item_id) AS item_mean
    FROM development WHERE isfinite(rating)
), by_age AS (SELECT item_age, count(*) AS n, avg(rating) AS mean_rating FROM points GROUP BY ALL)
SELECT a.*, b_third AS b_age,
       (SELECT nullif(corr(mean_rating, item_age) ^ 2, 'NaN') FROM by_age WHERE item_age BETWEEN 26 AND 74)
           AS r_squared,
       (SELECT nullif(corr(item_mean, item_age), 'NaN') FROM points WHERE item_age BETWEEN 26 AND 69) AS correlation
FROM by_age a LEFT JOIN thirds ON third IS NOT DISTINCT FROM item_age
"""

PREDICTOR_MEANS_AND_EFFECTS = f"""
SELECT 'item_age' AS predictor, item_age AS key_value, n, mean_rating, b_age AS effect, r_squared, correlation
FROM ({AGE_MEANS_AND_EFFECTS})
UNION ALL SELECT 'year_rated', year_rated, n, mean_rating, b_year, NULL, NULL FROM ({YEARLY_MEANS_AND_EFFECTS})
"""
