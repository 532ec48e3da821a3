q AS (
    SELECT 'silver_workorders' AS table_name, PlannedStartDate AS date,
           CASE WHEN r1 THEN 'PlannedQuantity is NULL' WHEN r2 THEN 'PlannedQuantity <= 0'
                WHEN r3 THEN 'PlannedEndDate < PlannedStartDate' END AS dq_reason
    FROM wo_flags WHERE r1 OR r2 OR r3
    UNION ALL
    SELECT 'silver_productionruns', RunDate,
           CASE WHEN r4 THEN 'ActualQuantity < 0' WHEN r5 THEN 'ScrapQuantity < 0'
                WHEN r6 THEN 'WorkOrderID not found in silver_workorders' END
    FROM run_flags WHERE r4 OR r5 OR r6
    UNION ALL
    SELECT 'silver_qualityinspections', InspectionDate,
           CASE WHEN r7 THEN 'DefectCount is NULL' WHEN r8 THEN 'DefectCount < 0'
                WHEN r9 THEN 'ProductionRunID not found in silver_productionruns' END
    FROM insp_flags WHERE r7 OR r8 OR r9
    UNION ALL
    SELECT 'silver_inventory', LastUpdated,
           CASE WHEN r10 THEN 'QuantityOnHand < 0' WHEN r11 THEN 'ProductID not found in products'
                WHEN r12 THEN 'PlantID not found in plants' END
    FROM inv_flags WHERE r10 OR r11 OR r12
)
SELECT table_name, date, dq_reason, COUNT(*) AS quarantined_rows FROM q GROUP BY table_name, date, dq_reason
