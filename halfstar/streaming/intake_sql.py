"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.intake`."""

from halfstar.plans.inputs_sql import CATALOGUE, EVENTS

PREPARED_EVENTS = f"""
WITH {CATALOGUE}, {EVENTS}
SELECT event_id, user_id, item_id, rating, title, genres, year_rated, release_year, item_age, rating_lag FROM all_events
"""

DAILY_FEED_QUALITY = """
SELECT DATE '1970-01-01' + CAST(floor(received_ts / 86400) AS INTEGER) AS received_on,
       count(*) AS n_deliveries, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (received_ts - ts > 3600) AS n_late,
       count(DISTINCT event_id) FILTER (
           user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating) OR ts IS NULL
       ) AS n_incomplete,
       count(DISTINCT event_id) FILTER (rating = 0) AS n_zero_ratings,
       count(DISTINCT event_id) FILTER (item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies))
           AS n_unknown_items
FROM rating_feed GROUP BY received_on
"""
