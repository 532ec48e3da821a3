SELECT 'workorders' AS table_name, CAST(NULL AS BIGINT) AS previous_mark, MAX(WorkOrderID) AS new_mark, COUNT(*) AS rows_added FROM workorders
UNION ALL SELECT 'productionruns', NULL, MAX(ProductionRunID), COUNT(*) FROM productionruns
UNION ALL SELECT 'qualityinspections', NULL, MAX(InspectionID), COUNT(*) FROM qualityinspections
UNION ALL SELECT 'inventory', NULL, MAX(InventoryID), COUNT(*) FROM inventory
