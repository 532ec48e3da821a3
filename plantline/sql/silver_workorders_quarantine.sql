SELECT WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts,
       CASE WHEN r1 THEN 'PlannedQuantity is NULL'
            WHEN r2 THEN 'PlannedQuantity <= 0'
            WHEN r3 THEN 'PlannedEndDate < PlannedStartDate' END AS dq_reason,
       (SELECT run_ts FROM params) AS quarantined_at
FROM wo_flags WHERE r1 OR r2 OR r3
