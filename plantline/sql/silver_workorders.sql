SELECT WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts
FROM wo_flags WHERE NOT (r1 OR r2 OR r3)
