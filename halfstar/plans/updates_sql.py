"""DuckDB reference query for :mod:`halfstar.plans.updates`, fitting both the old and new models from scratch."""

from halfstar.plans.maintenance_sql import HISTORY_WITH_DELIVERY, MERGED_CATALOGUE
from halfstar.plans.prediction_sql import SCORED_REQUESTS

PREDICTIONS_BEFORE_AND_AFTER = f"""
WITH new_history AS ({HISTORY_WITH_DELIVERY}), new_catalogue AS ({MERGED_CATALOGUE}),
old_state AS (WITH {SCORED_REQUESTS} SELECT * FROM scored),
new_state AS (
    WITH ratings AS (SELECT * FROM new_history), movies AS (SELECT * FROM new_catalogue), {SCORED_REQUESTS}
    SELECT * FROM scored
)
SELECT request_id, n.user_id, n.item_id, o.item_age AS old_item_age, o.prediction AS old_prediction,
       n.item_age, n.prediction
FROM old_state o JOIN new_state n USING (request_id)
"""
