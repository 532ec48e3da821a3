m AS (
    SELECT 'workorders' AS table_name, CAST(coalesce(MAX(WorkOrderID), 1000) AS BIGINT) AS max_id FROM workorders
    UNION ALL SELECT 'productionruns', CAST(coalesce(MAX(ProductionRunID), 5000) AS BIGINT) FROM productionruns
    UNION ALL SELECT 'qualityinspections', CAST(coalesce(MAX(InspectionID), 9000) AS BIGINT) FROM qualityinspections
    UNION ALL SELECT 'inventory', CAST(coalesce(MAX(InventoryID), 7000) AS BIGINT) FROM inventory
)
SELECT table_name, max_id, max_id + 1 AS next_id FROM m
