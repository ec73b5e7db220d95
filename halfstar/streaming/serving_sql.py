"""DuckDB SQL equivalents of the final results of :mod:`halfstar.streaming.serving`."""

from halfstar.plans.inputs_sql import EVENTS, HISTORY_MODEL, RMSE, single_fit_sql, score
from halfstar.plans.prediction_sql import SCORED_REQUESTS

ANSWERED_REQUESTS = f"WITH {SCORED_REQUESTS} SELECT request_id, user_id, item_id, prediction FROM scored"

DAILY_ERRORS = f"""
WITH {HISTORY_MODEL}, {EVENTS}, {score(single_fit_sql("rated_events"))}
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS rated_on, count(*) AS n_total,
       count(prediction) AS n_scored, {RMSE} AS rmse
FROM scored WHERE ts IS NOT NULL GROUP BY rated_on
"""

REQUEST_OUTCOMES = """
SELECT DISTINCT request_id, event_id, user_id, item_id, rating, f.ts - r.ts AS delay_seconds
FROM score_requests r JOIN rating_feed f USING (user_id, item_id)
WHERE isfinite(rating) AND f.ts - r.ts BETWEEN 0 AND 86400
"""
