SELECT table_name, rule_name, CAST(issue_count AS BIGINT) AS issue_count FROM (
    SELECT 'silver_workorders' AS table_name, 'PlannedQuantity_not_null' AS rule_name, COUNT(*) FILTER (WHERE r1) AS issue_count FROM wo_flags
    UNION ALL SELECT 'silver_workorders', 'PlannedQuantity_positive', COUNT(*) FILTER (WHERE r2) FROM wo_flags
    UNION ALL SELECT 'silver_workorders', 'EndDate_after_StartDate', COUNT(*) FILTER (WHERE r3) FROM wo_flags
    UNION ALL SELECT 'silver_productionruns', 'ActualQuantity_nonnegative', COUNT(*) FILTER (WHERE r4) FROM run_flags
    UNION ALL SELECT 'silver_productionruns', 'ScrapQuantity_nonnegative', COUNT(*) FILTER (WHERE r5) FROM run_flags
    UNION ALL SELECT 'silver_productionruns', 'WorkOrderID_exists', COUNT(*) FILTER (WHERE r6) FROM run_flags
    UNION ALL SELECT 'silver_qualityinspections', 'DefectCount_not_null', COUNT(*) FILTER (WHERE r7) FROM insp_flags
    UNION ALL SELECT 'silver_qualityinspections', 'DefectCount_nonnegative', COUNT(*) FILTER (WHERE r8) FROM insp_flags
    UNION ALL SELECT 'silver_qualityinspections', 'ProductionRunID_exists', COUNT(*) FILTER (WHERE r9) FROM insp_flags
    UNION ALL SELECT 'silver_inventory', 'QuantityOnHand_nonnegative', COUNT(*) FILTER (WHERE r10) FROM inv_flags
    UNION ALL SELECT 'silver_inventory', 'ProductID_exists', COUNT(*) FILTER (WHERE r11) FROM inv_flags
    UNION ALL SELECT 'silver_inventory', 'PlantID_exists', COUNT(*) FILTER (WHERE r12) FROM inv_flags
)
