"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.effects`."""

from halfstar.plans.inputs_sql import EVENTS, HISTORY_MODEL, single_fit_sql, score

CURRENT_ITEM_EFFECTS = """
WITH latest AS (
    SELECT item_id, rating FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
)
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM latest)) / (count(*) + 4.5) AS b_item
FROM latest GROUP BY item_id
"""

UPDATED_USER_EFFECTS = f"""
WITH {HISTORY_MODEL}, {EVENTS}, together AS (
    SELECT user_id, item_id, item_age, rating, false AS is_new FROM history
    UNION ALL SELECT user_id, item_id, item_age, rating, true FROM rated_events
), {score(single_fit_sql("together"))}
SELECT user_id, count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_new,
       sum(rating - mu - coalesce(b_item, 0)) / (count(*) + 4.5) AS b_user
FROM scored WHERE user_id IS NOT NULL GROUP BY user_id HAVING n_new > 0
"""

WEEKLY_ITEM_ACTIVITY = """
WITH timely AS (
    SELECT DISTINCT * FROM rating_feed WHERE item_id IS NOT NULL AND isfinite(rating) AND received_ts - ts <= 604800
)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) - back AS INTEGER) AS window_start, item_id,
       count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT *, unnest(range(7)) AS back FROM timely) GROUP BY window_start, item_id
"""
