"""DuckDB SQL equivalents of the :mod:`halfstar.plans.prediction` jobs that can be expressed in SQL."""

from halfstar.plans.inputs_sql import HISTORY_MODEL, REQUESTS, single_fit_sql, score
from halfstar.plans.recommendation_sql import NEIGHBOURS

SCORED_REQUESTS = f"{HISTORY_MODEL}, {REQUESTS}, {score(single_fit_sql('requests'))}"

REQUEST_PREDICTIONS = f"""
WITH {SCORED_REQUESTS} SELECT request_id, user_id, item_id, b_item, b_user, b_third AS b_age, prediction FROM scored
"""

FALLBACK_PREDICTIONS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id,
       if(mu IS NULL, NULL,
          least(5, greatest(0.5, mu + coalesce(b_item, 0) + coalesce(b_user, 0) + coalesce(b_third, 0))))
           AS prediction,
       if(b_user IS NULL, if(b_item IS NULL, 'new_both', 'new_user'), if(b_item IS NULL, 'new_item', 'known')) AS basis
FROM scored
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {NEIGHBOURS}, found AS (
    SELECT request_id, count(*) AS n, any_value(user_mean) + sum(similarity * d) / sum(similarity) AS prediction
    FROM score_requests r JOIN neighbours USING (item_id)
    JOIN deviations v ON v.user_id = r.user_id AND v.item_id = similar_item_id
    GROUP BY request_id
)
SELECT request_id, CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours, prediction
FROM score_requests LEFT JOIN found USING (request_id)
"""
