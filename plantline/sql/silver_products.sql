SELECT ProductID, ProductName, Category, (SELECT ingest_ts FROM params) AS ingestion_ts FROM products
