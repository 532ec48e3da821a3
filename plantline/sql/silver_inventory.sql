SELECT InventoryID, ProductID, PlantID, QuantityOnHand, LastUpdated,
       (SELECT ingest_ts FROM params) AS ingestion_ts
FROM inv_flags WHERE NOT (r10 OR r11 OR r12)
