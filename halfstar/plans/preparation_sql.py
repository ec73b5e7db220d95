"""DuckDB SQL equivalents of the :mod:`halfstar.plans.preparation` jobs."""

from halfstar.plans.inputs_sql import CATALOGUE, PREPARED

PREPARED_RATINGS = f"""
WITH {PREPARED}
SELECT rating_id, user_id, item_id, rating, title, genres, year_rated, release_year, item_age, rating_lag FROM prepared
"""

FIRST_PREPARED_RATINGS = f"""
WITH {PREPARED}
SELECT rating_id, user_id, item_id, rating, title, year_rated, item_age FROM prepared ORDER BY rating_id LIMIT 6
"""

IMPLAUSIBLE_RELEASE_YEARS = f"""
WITH {PREPARED}, stages AS (
    SELECT 'before' AS stage, item_id, title, title_year AS release_year FROM prepared
    UNION ALL SELECT 'after', item_id, title, release_year FROM prepared
)
SELECT *, count(*) AS n FROM stages WHERE release_year NOT BETWEEN 1900 AND 2018 GROUP BY ALL
"""

TITLE_YEAR_CONFLICTS = f"""
WITH {PREPARED}
SELECT item_id, title, release_year,
       TRY_CAST(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INTEGER) AS bracket_year,
       overridden, release_year BETWEEN 1900 AND 2018 AS passes_audit,
       (SELECT count(*) FROM ratings r WHERE r.item_id = c.item_id) AS n
FROM catalogue c WHERE bracket_year <> release_year
"""

CORRECTED_RATING_ROWS = f"""
WITH {PREPARED}
SELECT rating_id, item_id, title_year AS old_release_year, release_year, item_age, rating_lag
FROM prepared WHERE title_year IS DISTINCT FROM release_year
"""

SUGGESTED_OVERRIDES = f"""
WITH {CATALOGUE}, titled AS (
    SELECT *, TRY_CAST(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INTEGER) AS bracket_year FROM catalogue
)
SELECT (SELECT coalesce(max(override_id), 0) FROM year_overrides) + row_number() OVER (ORDER BY item_id) AS override_id,
       item_id, bracket_year AS release_year
FROM titled
WHERE bracket_year BETWEEN 1900 AND 2018 AND bracket_year <> titled.release_year
  AND NOT (overridden AND titled.release_year BETWEEN 1900 AND 2018)
"""
