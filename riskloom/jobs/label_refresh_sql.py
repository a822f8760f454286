"""DuckDB reference query for testing the label refresh, expressed as a comparison of two full rebuilds."""

from riskloom.plans.labels_sql import BOTH_LABELS, SNAPSHOT_DATE

_EARLIER_LABELS = BOTH_LABELS.replace(SNAPSHOT_DATE, "TIMESTAMP '2024-11-22'")

REFRESHED_LABELS = f"""
SELECT later.*,
       CASE WHEN earlier.target_fpd5 IS NULL THEN 'inserted'
            WHEN earlier.target_fpd5 <> later.target_fpd5
              OR earlier.target_ever15mob03 <> later.target_ever15mob03 THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM ({BOTH_LABELS}) later LEFT JOIN ({_EARLIER_LABELS}) earlier USING (id_contrato)
"""
