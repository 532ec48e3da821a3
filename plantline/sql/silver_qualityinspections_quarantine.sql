SELECT InspectionID, ProductionRunID, DefectType, DefectCount, InspectionDate,
       (SELECT ingest_ts FROM params) AS ingestion_ts,
       CASE WHEN r7 THEN 'DefectCount is NULL'
            WHEN r8 THEN 'DefectCount < 0'
            WHEN r9 THEN 'ProductionRunID not found in silver_productionruns' END AS dq_reason,
       (SELECT run_ts FROM params) AS quarantined_at
FROM insp_flags WHERE r7 OR r8 OR r9
