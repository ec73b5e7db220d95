"""DuckDB SQL equivalents of the :mod:`halfstar.plans.ingestion` jobs that can be expressed in SQL."""

from halfstar.plans.inputs_sql import RATING_FIELDS

INVALID_LINES_PER_FILE = f"""
WITH {RATING_FIELDS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS nth FROM rating_fields)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (accepted AND (user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL))
           AS n_incomplete,
       count(*) FILTER (accepted AND rating = 0) AS n_zero_ratings,
       count(item_id) FILTER (accepted AND item_id NOT IN (SELECT item_id FROM movies)) AS n_unknown_items,
       count(*) FILTER (accepted AND nth > 1) AS n_repeats
FROM numbered GROUP BY file_name
"""
