"""DuckDB reference queries for the :mod:`halfstar.plans.splitting` jobs."""

from halfstar.plans.inputs_sql import HOLDOUT, SPLIT, draw, key_exists_sql

SPLIT_LABELS = f"WITH {SPLIT} SELECT rating_id, split FROM labelled"

HOLDOUT_LABELS = f"""
WITH {HOLDOUT}
SELECT rating_id, stratum, CASE WHEN validates THEN 'validation' ELSE 'development' END AS split,
       drawn AND NOT validates AS returned
FROM holdout
"""

TIME_STRATIFIED_HOLDOUT = f"""
WITH {draw("by_time", "ratings", "ts", 2, 1)} SELECT rating_id, stratum, drawn AS held_out FROM by_time
"""

SPLIT_BALANCE = f"""
WITH {SPLIT}, flagged AS (
    SELECT split, rating, {key_exists_sql("train", "item_id", "l")} AS item_seen,
           {key_exists_sql("train", "user_id", "l")} AS user_seen
    FROM labelled l WHERE isfinite(rating)
)
SELECT split, rating, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       count(*) FILTER (NOT item_seen) AS n_unseen_items, count(*) FILTER (NOT user_seen) AS n_unseen_users
FROM flagged GROUP BY split, rating
"""
