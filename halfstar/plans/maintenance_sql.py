"""DuckDB SQL equivalents of the :mod:`halfstar.plans.maintenance` jobs."""

from halfstar.plans.inputs_sql import MOVIE_FIELDS, RATING_FIELDS, key_exists_sql

FEED_ROWS_WITH_KNOWN_KEYS = f"""
SELECT * EXCLUDE (received_ts) FROM rating_feed f
WHERE {key_exists_sql("ratings", "user_id", "f")} AND {key_exists_sql("ratings", "item_id", "f")}
"""

FEED_ROWS_NOT_IN_HISTORY = """
SELECT * EXCLUDE (received_ts) FROM rating_feed f
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id IS NOT DISTINCT FROM f.user_id AND r.item_id IS NOT DISTINCT FROM f.item_id
      AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts
)
"""

HISTORY_WITH_DELIVERY = f"""
WITH {RATING_FIELDS}
SELECT 'history' AS source, rating_id AS source_id, user_id, item_id, rating, ts FROM ratings
UNION ALL SELECT 'delivery', line_id, user_id, item_id, rating, ts FROM rating_fields WHERE accepted
"""

MERGED_CATALOGUE = f"""
WITH {MOVIE_FIELDS}, winners AS (
    SELECT * FROM movie_fields WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1
)
SELECT w.item_id, w.title, w.genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN m.title = w.title AND m.genres = w.genres THEN 'unchanged' ELSE 'updated' END AS outcome
FROM winners w LEFT JOIN movies m ON w.item_id = m.item_id
UNION ALL SELECT item_id, title, genres, 'unchanged' FROM movies WHERE item_id NOT IN (SELECT item_id FROM winners)
"""

LATEST_RATING_PER_PAIR = """
WITH versions AS (
    SELECT rating_id AS id, user_id, item_id, rating, ts, 'history' AS source FROM ratings
    UNION SELECT event_id, user_id, item_id, rating, ts, 'feed' FROM rating_feed
)
SELECT user_id, item_id, rating, ts, source, count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
FROM versions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, id DESC) = 1
"""
