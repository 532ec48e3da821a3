SELECT PlantID, PlantName, Location, (SELECT ingest_ts FROM params) AS ingestion_ts FROM plants
