SELECT SupplierID, SupplierName, Region, (SELECT ingest_ts FROM params) AS ingestion_ts FROM suppliers
