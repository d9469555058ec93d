"""DuckDB SQL equivalent of the streaming daily activity aggregation."""

from citelake.queries.curation_sql import NORMALIZED_DOI

FIELD_ACTIVITY = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, primary_field, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER ({NORMALIZED_DOI} IS NOT NULL) AS with_doi, max(update_id) AS last_update_id
FROM work_updates GROUP BY ALL
"""
