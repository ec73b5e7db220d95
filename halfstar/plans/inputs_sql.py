"""Shared common table expressions (CTEs) for building the DuckDB SQL equivalents of the jobs.

They favour readability, using window functions and self-joins that the Spark jobs avoid.
"""

from __future__ import annotations

YEAR_RATED = (
    "CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER)"
)

CATALOGUE = """
corrections AS (SELECT item_id, arg_max(release_year, override_id) AS corrected FROM year_overrides GROUP BY item_id),
catalogue AS (
    SELECT coalesce(m.item_id, c.item_id) AS item_id, title, genres,
           m.item_id IS NOT NULL AS listed,
           corrected IS NOT NULL AS overridden,
           TRY_CAST(regexp_extract(title, '[0-9]{4}') AS INTEGER) AS title_year,
           coalesce(corrected, title_year) AS release_year
    FROM movies m FULL JOIN corrections c ON m.item_id = c.item_id
)"""


def _enrich_sql(relation: str) -> str:
    return f"""
    SELECT r.*, title, genres, listed, title_year, release_year, {YEAR_RATED} AS year_rated,
           2020 - release_year AS item_age, year_rated - release_year AS rating_lag
    FROM {relation} r LEFT JOIN catalogue c ON r.item_id = c.item_id"""


PREPARED = f"""{CATALOGUE},
prepared AS ({_enrich_sql("ratings")}),
history AS (SELECT * FROM prepared WHERE isfinite(rating))"""

EVENTS = f"""
all_events AS ({_enrich_sql("(SELECT DISTINCT * FROM rating_feed)")}),
rated_events AS (SELECT * FROM all_events WHERE isfinite(rating))"""

REQUESTS = f"requests AS ({_enrich_sql('score_requests')})"


def _parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]{{1,18}} *') THEN TRY_CAST({field} AS BIGINT) END"


RATING_FIELDS = f"""
rating_fields AS (
    SELECT line_id, file_name, line, len(f) = 4 AS accepted,
           {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS item_id,
           CASE WHEN regexp_full_match(f[3], ' *-?[0-9]{{1,18}}([.][0-9]+)? *')
                THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           {_parse_integer_sql("f[4]")} AS ts
    FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
)"""

MOVIE_FIELDS = f"""
movie_fields AS (
    SELECT line_id, {_parse_integer_sql("f[1]")} AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
)"""


def draw(
    cte_name: str, relation: str, target_col: str, sample_tenths: int, seed: int
) -> str:
    """Build the stratified sampling CTE ``cte_name``: ``relation`` plus its ``stratum`` and a ``drawn`` flag."""
    return f"""
{cte_name}_cuts AS (
    SELECT DISTINCT cut FROM (
        SELECT unnest(quantile_cont({target_col}, [0.25, 0.5, 0.75])) AS cut, min({target_col}) AS lowest
        FROM {relation} WHERE isfinite(CAST({target_col} AS DOUBLE))
    ) WHERE cut > lowest
),
{cte_name} AS (
    SELECT *, stratum IS NOT NULL AND
              row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id))
              <= (count(*) OVER (PARTITION BY stratum) * {sample_tenths} + 9) // 10 AS drawn
    FROM (
        SELECT *, CASE WHEN isfinite(CAST({target_col} AS DOUBLE))
                       THEN CAST((SELECT count(*) FROM {cte_name}_cuts WHERE cut < {target_col}) AS INTEGER) END AS stratum
        FROM {relation}
    )
)"""


def key_exists_sql(
    relation: str, key: str, outer_alias: str, condition: str = "true"
) -> str:
    """Build a null-safe EXISTS predicate that checks whether the outer row's key occurs in ``relation``."""
    return f"EXISTS (SELECT 1 FROM {relation} k WHERE k.{key} IS NOT DISTINCT FROM {outer_alias}.{key} AND {condition})"


HOLDOUT = f"""{PREPARED}, {draw("candidates", "prepared", "rating", 1, 1)},
holdout AS (
    SELECT *, drawn AND {key_exists_sql("candidates", "user_id", "c", "NOT k.drawn")}
                    AND {key_exists_sql("candidates", "item_id", "c", "NOT k.drawn")} AS validates
    FROM candidates c
)"""

SPLIT = f"""{HOLDOUT},
development AS (SELECT * EXCLUDE (stratum, drawn, validates) FROM holdout WHERE NOT validates),
validation AS (SELECT * EXCLUDE (stratum, drawn, validates) FROM holdout WHERE validates),
{draw("second_draw", "development", "rating", 2, 2)},
labelled AS (
    SELECT * EXCLUDE (stratum, drawn), CASE WHEN drawn THEN 'test' ELSE 'train' END AS split FROM second_draw
    UNION ALL SELECT *, 'validation' FROM validation
),
train AS (SELECT * FROM labelled WHERE split = 'train' AND isfinite(rating)),
test AS (SELECT * FROM labelled WHERE split = 'test')"""


def single_fit_sql(
    relation: str, penalty: float | str = 4.5, third_key: str = "item_age"
) -> str:
    """Build a subquery that adds the columns :func:`fit` and :func:`score` need to run a single fit on ``relation``."""
    return f"(SELECT *, 0 AS fit, {penalty} AS p1, {penalty} AS p2, {penalty} AS p3, {third_key} AS third FROM {relation})"


def fit(relation: str, prefix: str = "") -> str:
    """Build CTEs for the global mean and the three effects, grouped by ``fit``, with penalties p1, p2 and p3."""
    return f"""
{prefix}step0 AS (SELECT fit, p1, p2, p3, item_id, user_id, third, rating FROM {relation}),
{prefix}means AS (SELECT fit, avg(rating) AS mu, count(*) AS n_train FROM {prefix}step0 GROUP BY fit),
{prefix}step1 AS (SELECT r.*, rating - mu AS e FROM {prefix}step0 r JOIN {prefix}means USING (fit)),
{prefix}items AS (
    SELECT fit, item_id, count(*) AS n_item, sum(e) / (count(*) + p1) AS b_item
    FROM {prefix}step1 GROUP BY fit, item_id, p1
),
{prefix}step2 AS (
    SELECT r.* REPLACE (e - b_item AS e)
    FROM {prefix}step1 r JOIN {prefix}items i ON r.fit = i.fit AND r.item_id IS NOT DISTINCT FROM i.item_id
),
{prefix}users AS (
    SELECT fit, user_id, count(*) AS n_user, sum(e) / (count(*) + p2) AS b_user
    FROM {prefix}step2 GROUP BY fit, user_id, p2
),
{prefix}thirds AS (
    SELECT r.fit, third, count(*) AS n_third, sum(e - b_user) / (count(*) + p3) AS b_third
    FROM {prefix}step2 r JOIN {prefix}users u ON r.fit = u.fit AND r.user_id IS NOT DISTINCT FROM u.user_id
    GROUP BY r.fit, third, p3
)"""


def score(relation: str, prefix: str = "") -> str:
    """Build the ``scored`` CTE: ``relation`` joined to its effects, with a ``prediction`` column."""
    return f"""
{prefix}scored AS (
    SELECT r.*, mu, n_train, n_item, n_user, b_item, b_user, b_third, mu + b_item + b_user + b_third AS prediction
    FROM {relation} r
    LEFT JOIN {prefix}means m ON r.fit = m.fit
    LEFT JOIN {prefix}items i ON r.fit = i.fit AND r.item_id IS NOT DISTINCT FROM i.item_id
    LEFT JOIN {prefix}users u ON r.fit = u.fit AND r.user_id IS NOT DISTINCT FROM u.user_id
    LEFT JOIN {prefix}thirds t ON r.fit = t.fit AND r.third IS NOT DISTINCT FROM t.third
)"""


def terms(prefix: str = "") -> str:
    """Build a subquery that lists the terms of a single fit as (term, key_value, n, effect)."""
    return f"""(
    SELECT 'mu' AS term, CAST(NULL AS BIGINT) AS key_value, coalesce(max(n_train), 0) AS n, max(mu) AS effect
    FROM {prefix}means
    UNION ALL SELECT 'item', item_id, n_item, b_item FROM {prefix}items
    UNION ALL SELECT 'user', user_id, n_user, b_user FROM {prefix}users
    UNION ALL SELECT 'age', third, n_third, b_third FROM {prefix}thirds
)"""


RMSE = "sqrt(avg((rating - prediction) ^ 2))"
HISTORY_MODEL = f"{PREPARED}, {fit(single_fit_sql('history'))}"


def histogram_sql(relation: str, bins: int, min_spread: float = 0) -> str:
    """Build the ``bars`` CTE: a histogram of ``x`` for each ``series`` in ``relation``, as (series, bin, lo, hi, n)."""
    return f"""
ranges AS (
    SELECT series, min(x) AS low, max(x) AS high, count(*) AS total, (high - low) / {bins - 1} AS w,
           high = low OR high - low < {min_spread} AS flat, ceil(low / w - 0.5 - 1e-9) AS k
    FROM {relation} GROUP BY series
),
hits AS (
    SELECT series, least(ceil(x / w - 0.5 - 1e-9) - k, {bins - 1}) AS bin, count(*) AS n
    FROM {relation} JOIN ranges USING (series) GROUP BY ALL
),
bars AS (
    SELECT series, CAST(bin AS INTEGER) AS bin, (k + bin - 0.5) * w AS lo, (k + bin + 0.5) * w AS hi,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges WHERE NOT flat) LEFT JOIN hits USING (series, bin)
    UNION ALL SELECT series, 0, low, high, total FROM ranges WHERE flat
)"""
