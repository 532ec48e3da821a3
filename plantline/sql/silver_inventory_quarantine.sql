SELECT InventoryID, ProductID, PlantID, QuantityOnHand, LastUpdated,
       (SELECT ingest_ts FROM params) AS ingestion_ts,
       CASE WHEN r10 THEN 'QuantityOnHand < 0'
            WHEN r11 THEN 'ProductID not found in products'
            WHEN r12 THEN 'PlantID not found in plants' END AS dq_reason,
       (SELECT run_ts FROM params) AS quarantined_at
FROM inv_flags WHERE r10 OR r11 OR r12
