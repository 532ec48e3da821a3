counts AS (
    SELECT 'silver_workorders' AS table_name, strftime(PlannedStartDate, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r1) AS c1, COUNT(*) FILTER (WHERE r2) AS c2, COUNT(*) FILTER (WHERE r3) AS c3
    FROM wo_flags WHERE PlannedStartDate IS NOT NULL GROUP BY 2
),
run_counts AS (
    SELECT strftime(RunDate, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r4) AS c4, COUNT(*) FILTER (WHERE r5) AS c5, COUNT(*) FILTER (WHERE r6) AS c6
    FROM run_flags WHERE RunDate IS NOT NULL GROUP BY 1
),
insp_counts AS (
    SELECT strftime(InspectionDate, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r7) AS c7, COUNT(*) FILTER (WHERE r8) AS c8, COUNT(*) FILTER (WHERE r9) AS c9
    FROM insp_flags WHERE InspectionDate IS NOT NULL GROUP BY 1
),
inv_counts AS (
    SELECT strftime(LastUpdated, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r10) AS c10, COUNT(*) FILTER (WHERE r11) AS c11, COUNT(*) FILTER (WHERE r12) AS c12
    FROM inv_flags WHERE LastUpdated IS NOT NULL GROUP BY 1
),
rows_ AS (
    SELECT table_name, run_id, 'PlannedQuantity_not_null' AS rule_name, c1 AS issue_count FROM counts
    UNION ALL SELECT table_name, run_id, 'PlannedQuantity_positive', c2 FROM counts
    UNION ALL SELECT table_name, run_id, 'EndDate_after_StartDate', c3 FROM counts
    UNION ALL SELECT 'silver_productionruns', run_id, 'ActualQuantity_nonnegative', c4 FROM run_counts
    UNION ALL SELECT 'silver_productionruns', run_id, 'ScrapQuantity_nonnegative', c5 FROM run_counts
    UNION ALL SELECT 'silver_productionruns', run_id, 'WorkOrderID_exists', c6 FROM run_counts
    UNION ALL SELECT 'silver_qualityinspections', run_id, 'DefectCount_not_null', c7 FROM insp_counts
    UNION ALL SELECT 'silver_qualityinspections', run_id, 'DefectCount_nonnegative', c8 FROM insp_counts
    UNION ALL SELECT 'silver_qualityinspections', run_id, 'ProductionRunID_exists', c9 FROM insp_counts
    UNION ALL SELECT 'silver_inventory', run_id, 'QuantityOnHand_nonnegative', c10 FROM inv_counts
    UNION ALL SELECT 'silver_inventory', run_id, 'ProductID_exists', c11 FROM inv_counts
    UNION ALL SELECT 'silver_inventory', run_id, 'PlantID_exists', c12 FROM inv_counts
)
SELECT table_name, run_id, rule_name, CAST(issue_count AS BIGINT) AS issue_count,
       CAST(lag(issue_count) OVER (PARTITION BY table_name, rule_name ORDER BY run_id) AS BIGINT) AS prev_count,
       CAST(issue_count - lag(issue_count) OVER (PARTITION BY table_name, rule_name ORDER BY run_id) AS BIGINT) AS change
FROM rows_
