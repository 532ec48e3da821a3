SELECT ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts,
       CASE WHEN r4 THEN 'ActualQuantity < 0'
            WHEN r5 THEN 'ScrapQuantity < 0'
            WHEN r6 THEN 'WorkOrderID not found in silver_workorders' END AS dq_reason,
       (SELECT run_ts FROM params) AS quarantined_at
FROM run_flags WHERE r4 OR r5 OR r6
