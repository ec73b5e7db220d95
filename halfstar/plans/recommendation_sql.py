"""DuckDB reference queries for the SQL-expressible :mod:`halfstar.plans.recommendation` jobs, comparing all pairs."""

from halfstar.plans.inputs_sql import HISTORY_MODEL

BEST_AND_WORST_MOVIES = """
WITH rated AS (SELECT item_id, rating - avg(rating) OVER () AS e FROM ratings WHERE isfinite(rating)),
totals AS (
    SELECT item_id, count(*) AS n, sum(e) AS total, unnest(CAST([0, 4.5] AS DOUBLE[])) AS penalty
    FROM rated WHERE item_id IS NOT NULL GROUP BY item_id
),
effects AS (SELECT *, total / (n + penalty) AS b_item, unnest(['best', 'worst']) AS side FROM totals)
SELECT penalty, side,
       CAST(row_number() OVER (
           PARTITION BY penalty, side ORDER BY if(side = 'best', -1, 1) * round(b_item, 9), n DESC, item_id
       ) AS INTEGER) AS place,
       item_id, title, n, b_item
FROM effects LEFT JOIN movies USING (item_id) QUALIFY place <= 10
"""

BEST_UNSEEN_MOVIES = f"""
WITH {HISTORY_MODEL}, offers AS (
    SELECT item_id, mu, b_item + b_third AS score
    FROM items JOIN means USING (fit) JOIN catalogue USING (item_id)
    JOIN thirds ON third IS NOT DISTINCT FROM 2020 - release_year
    WHERE listed
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS place,
       item_id, mu + score + b_user AS prediction
FROM users u, offers o
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = o.item_id)
QUALIFY place <= 10
"""

NEIGHBOURS = """
deviations AS (
    SELECT user_id, item_id, avg(avg(rating)) OVER (PARTITION BY user_id) AS user_mean, avg(rating) - user_mean AS d
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) GROUP BY user_id, item_id
),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common,
           sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)) AS similarity
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING n_common >= 20 AND least(sum(a.d * a.d), sum(b.d * b.d)) >= 1e-9
),
neighbours AS (
    SELECT item_id,
           CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id) AS INTEGER)
               AS place,
           similar_item_id, n_common, similarity
    FROM cosines WHERE round(similarity, 9) > 0 QUALIFY place <= 10
)"""

SIMILAR_MOVIES = f"WITH {NEIGHBOURS} SELECT * FROM neighbours"

MOVIES_SIMILAR_TO_FAVOURITES = f"""
WITH {NEIGHBOURS}, favourites AS (
    SELECT user_id, item_id AS liked FROM ratings WHERE user_id IS NOT NULL AND isfinite(rating)
    GROUP BY user_id, item_id HAVING avg(rating) >= 4
), candidates AS (
    SELECT user_id, similar_item_id AS item_id, sum(similarity) AS strength, count(*) AS n_supporters,
           first(liked ORDER BY round(similarity, 9) DESC, liked) AS because_item_id
    FROM favourites JOIN neighbours ON liked = neighbours.item_id GROUP BY user_id, similar_item_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 9) DESC, item_id) AS INTEGER) AS place,
       item_id, strength, n_supporters, because_item_id
FROM candidates SEMI JOIN movies USING (item_id) ANTI JOIN ratings USING (user_id, item_id) QUALIFY place <= 10
"""

SIMILAR_USERS = """
WITH links AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id QUALIFY size >= 20
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
"""
