run_cascade AS (
    SELECT 'silver_productionruns' AS table_name,
           CASE WHEN r.WorkOrderID IS NULL THEN 'null_key'
                WHEN NOT EXISTS (SELECT 1 FROM workorders w WHERE w.WorkOrderID = r.WorkOrderID) THEN 'missing'
                ELSE 'rejected' END AS parent_state
    FROM run_flags r
    WHERE coalesce(r4, false) = false AND coalesce(r5, false) = false AND r6
),
insp_cascade AS (
    SELECT 'silver_qualityinspections' AS table_name,
           CASE WHEN q.ProductionRunID IS NULL THEN 'null_key'
                WHEN NOT EXISTS (SELECT 1 FROM productionruns r WHERE r.ProductionRunID = q.ProductionRunID) THEN 'missing'
                ELSE 'rejected' END AS parent_state
    FROM insp_flags q
    WHERE coalesce(r7, false) = false AND coalesce(r8, false) = false AND r9
)
SELECT table_name, parent_state, COUNT(*) AS "rows"
FROM (SELECT * FROM run_cascade UNION ALL SELECT * FROM insp_cascade)
GROUP BY table_name, parent_state
