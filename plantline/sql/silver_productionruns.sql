SELECT ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts
FROM run_flags WHERE NOT (r4 OR r5 OR r6)
