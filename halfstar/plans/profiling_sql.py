"""DuckDB SQL equivalents of the :mod:`halfstar.plans.profiling` jobs."""

from halfstar.plans.inputs_sql import PREPARED, RATING_FIELDS, SPLIT, histogram_sql
from halfstar.plans.screening_sql import EFFECT_HISTOGRAMS

_MISSING_COLUMNS = """concat_ws(',',
    if(user_id IS NULL, 'user_id', NULL), if(item_id IS NULL, 'item_id', NULL),
    if(rating IS NULL OR isnan(rating), 'rating', NULL), if(title IS NULL, 'title', NULL),
    if(genres IS NULL, 'genres', NULL), if(year_rated IS NULL, 'year_rated', NULL),
    if(release_year IS NULL, 'release_year', NULL), if(item_age IS NULL, 'item_age', NULL),
    if(rating_lag IS NULL, 'rating_lag', NULL))"""

_MEASURES = """
    unnest(['n_rows', 'n_columns', 'n_zero_ratings', 'n_items', 'n_users']) AS measure,
    unnest([count(*), {}, count(*) FILTER (rating = 0), count(DISTINCT [item_id]), count(DISTINCT [user_id])]) AS value
"""

SOURCE_MEASURES = f"""
WITH {RATING_FIELDS}
SELECT 'history' AS source, {_MEASURES.format(5)} FROM ratings
UNION ALL SELECT 'feed', {_MEASURES.format(6)} FROM rating_feed
UNION ALL SELECT 'delivery', {_MEASURES.format(4)} FROM rating_fields WHERE accepted
"""

DATASET_CHECKS = f"""
WITH {SPLIT}, checked AS (
    SELECT *, if(split = 'validation', split, 'development') AS dataset, {_MISSING_COLUMNS} AS missing FROM labelled
)
SELECT dataset, count(rating_id) AS n_rows, 9 AS n_columns, count(*) FILTER (rating = 0) AS n_zero_ratings,
       count(DISTINCT [item_id]) FILTER (rating_id IS NOT NULL) AS n_items,
       count(DISTINCT [user_id]) FILTER (rating_id IS NOT NULL) AS n_users,
       count(*) FILTER (missing <> '') AS n_incomplete
FROM (VALUES ('development'), ('validation')) sets (dataset) LEFT JOIN checked USING (dataset) GROUP BY dataset
"""

INCOMPLETE_RATINGS = f"""
WITH {PREPARED}
SELECT rating_id, user_id, item_id, {_MISSING_COLUMNS} AS missing_columns FROM prepared WHERE missing_columns <> ''
"""

INTEGRITY_VIOLATIONS = f"""
WITH {PREPARED}, flags AS (
    SELECT user_id, [
        if(user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating) OR ts IS NULL, 'missing_value', NULL),
        if(rating = 0, 'zero_rating', NULL),
        if(NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5), 'off_scale', NULL),
        if(item_id IS NOT NULL AND listed IS NOT TRUE, 'unknown_item', NULL),
        if(user_id IS NOT NULL AND item_id IS NOT NULL
           AND rating_id > min(rating_id) OVER (PARTITION BY user_id, item_id), 'repeated_pair', NULL),
        if(rating_id > min(rating_id) OVER (PARTITION BY user_id, item_id, rating, ts), 'repeated_row', NULL),
        if(year_rated < release_year, 'before_release', NULL)
    ] AS found
    FROM prepared
), kinds AS (
    SELECT unnest(['missing_value', 'zero_rating', 'off_scale', 'unknown_item', 'repeated_pair', 'repeated_row',
                   'before_release']) AS flaw
)
SELECT flaw, count(found) AS n_rows, count(DISTINCT user_id) AS n_users
FROM kinds LEFT JOIN (SELECT user_id, unnest(found) AS found FROM flags) ON flaw = found GROUP BY flaw
"""

ITEM_RATING_STATS = """
SELECT item_id, title, count(*) AS n, count(*) FILTER (isfinite(rating)) AS n_rated,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating, count(DISTINCT [user_id]) AS n_users
FROM ratings LEFT JOIN movies USING (item_id) GROUP BY item_id, title
"""

ACTIVE_USER_MEANS = """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings WHERE isfinite(rating)
GROUP BY user_id HAVING n >= 100
"""

USER_MEAN_HISTOGRAM = f"""
WITH points AS (SELECT 0 AS series, avg(rating) AS x FROM ratings WHERE isfinite(rating) GROUP BY user_id),
{histogram_sql("points", 30)}
SELECT bin, lo, hi, n FROM bars WHERE (SELECT count(*) FROM points) >= 100
"""

ACTIVITY_HISTOGRAMS = f"""
WITH points AS (
    SELECT 'item' AS series, log10(count(*)) AS x FROM ratings GROUP BY item_id
    UNION ALL SELECT 'user', log10(count(*)) FROM ratings GROUP BY user_id
), {histogram_sql("points", 30)}
SELECT series AS kind, bin, 10 ^ lo AS lo, 10 ^ hi AS hi, n FROM bars
"""


def _over_subset_sql(subset: str, sql: str) -> str:
    """Wrap ``sql`` in a subquery that restricts ``ratings`` to the given subset of the split."""
    subset_sql = f"SELECT rating_id, user_id, item_id, rating, ts FROM (WITH {SPLIT} SELECT * FROM {subset})"
    return f"(WITH chosen AS ({subset_sql}) SELECT * FROM (WITH ratings AS (FROM chosen) SELECT * FROM ({sql})))"


EXPLORATION_HISTOGRAMS = f"""
SELECT kind || '_activity' AS chart, bin, lo, hi, n FROM {_over_subset_sql("development", ACTIVITY_HISTOGRAMS)}
UNION ALL SELECT 'user_mean', * FROM {_over_subset_sql("train", USER_MEAN_HISTOGRAM)}
UNION ALL SELECT term || '_effect', bin, lo, hi, n FROM {_over_subset_sql("train", EFFECT_HISTOGRAMS)}
"""

DOMINANT_KEYS = """
SELECT * FROM (
    SELECT 'item' AS kind, item_id AS key_value, count(*) AS n FROM ratings GROUP BY item_id
    UNION ALL SELECT 'user', user_id, count(*) FROM ratings GROUP BY user_id
) WHERE key_value IS NOT NULL AND n * 500 >= (SELECT count(*) FROM ratings)
"""

GENRE_PROFILE = f"""
WITH {PREPARED}, named AS (
    SELECT DISTINCT rating_id, user_id, item_id, rating, lower(trim(name, ' ')) AS genre,
           if(item_age BETWEEN 26 AND 74, item_age, NULL) AS x
    FROM (SELECT *, unnest(string_split(genres, '|')) AS name FROM history)
)
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, if(count(DISTINCT x) > 1, regr_slope(rating, x), NULL) AS age_slope
FROM named WHERE genre <> '' GROUP BY genre
"""
