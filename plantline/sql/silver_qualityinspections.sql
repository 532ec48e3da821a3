SELECT InspectionID, ProductionRunID, DefectType, DefectCount, InspectionDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts
FROM insp_flags WHERE NOT (r7 OR r8 OR r9)
