SELECT 'plants' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM plants
UNION ALL SELECT 'products' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM products
UNION ALL SELECT 'suppliers' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM suppliers
UNION ALL SELECT 'workorders' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM workorders
UNION ALL SELECT 'productionruns' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM productionruns
UNION ALL SELECT 'qualityinspections' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM qualityinspections
UNION ALL SELECT 'inventory' AS table_name, 'batch-0001' AS batch_id, 'archive' AS place, COUNT(*) AS row_count FROM inventory
UNION ALL SELECT 'plants', 'batch-0002', 'history', (SELECT COUNT(DISTINCT PlantID) FROM plants_changes)
    + (SELECT COUNT(*) FROM plants WHERE PlantID NOT IN (SELECT PlantID FROM plants_changes WHERE PlantID IS NOT NULL))
UNION ALL SELECT 'products', 'batch-0002', 'history', (SELECT COUNT(DISTINCT ProductID) FROM products_changes)
    + (SELECT COUNT(*) FROM products WHERE ProductID NOT IN (SELECT ProductID FROM products_changes WHERE ProductID IS NOT NULL))
UNION ALL SELECT 'workorders', 'batch-0002', 'history', (SELECT COUNT(DISTINCT WorkOrderID) FROM workorders_changes)
    + (SELECT COUNT(*) FROM workorders WHERE WorkOrderID NOT IN (SELECT WorkOrderID FROM workorders_changes WHERE WorkOrderID IS NOT NULL))
UNION ALL SELECT 'productionruns', 'batch-0002', 'history', (SELECT COUNT(DISTINCT ProductionRunID) FROM productionruns_changes)
    + (SELECT COUNT(*) FROM productionruns WHERE ProductionRunID NOT IN (SELECT ProductionRunID FROM productionruns_changes WHERE ProductionRunID IS NOT NULL))
UNION ALL SELECT 'qualityinspections', 'batch-0002', 'history', (SELECT COUNT(DISTINCT InspectionID) FROM qualityinspections_changes)
    + (SELECT COUNT(*) FROM qualityinspections WHERE InspectionID NOT IN (SELECT InspectionID FROM qualityinspections_changes WHERE InspectionID IS NOT NULL))
UNION ALL SELECT 'inventory', 'batch-0002', 'history', (SELECT COUNT(DISTINCT InventoryID) FROM inventory_changes)
    + (SELECT COUNT(*) FROM inventory WHERE InventoryID NOT IN (SELECT InventoryID FROM inventory_changes WHERE InventoryID IS NOT NULL))
UNION ALL SELECT 'suppliers', 'batch-0002', 'history', COUNT(*) FROM suppliers
