metrics AS (
    SELECT 'plants' AS table_name, 'PlantID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlantID IS NULL) AS null_count FROM plants
    UNION ALL SELECT 'plants' AS table_name, 'PlantName' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlantName IS NULL) AS null_count FROM plants
    UNION ALL SELECT 'plants' AS table_name, 'Location' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE Location IS NULL) AS null_count FROM plants
    UNION ALL SELECT 'products' AS table_name, 'ProductID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductID IS NULL) AS null_count FROM products
    UNION ALL SELECT 'products' AS table_name, 'ProductName' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductName IS NULL) AS null_count FROM products
    UNION ALL SELECT 'products' AS table_name, 'Category' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE Category IS NULL) AS null_count FROM products
    UNION ALL SELECT 'suppliers' AS table_name, 'SupplierID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SupplierID IS NULL) AS null_count FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'SupplierName' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE SupplierName IS NULL) AS null_count FROM suppliers
    UNION ALL SELECT 'suppliers' AS table_name, 'Region' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE Region IS NULL) AS null_count FROM suppliers
    UNION ALL SELECT 'workorders' AS table_name, 'WorkOrderID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE WorkOrderID IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'workorders' AS table_name, 'ProductID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductID IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'workorders' AS table_name, 'PlantID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlantID IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'workorders' AS table_name, 'PlannedQuantity' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlannedQuantity IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'workorders' AS table_name, 'PlannedStartDate' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlannedStartDate IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'workorders' AS table_name, 'PlannedEndDate' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlannedEndDate IS NULL) AS null_count FROM workorders
    UNION ALL SELECT 'productionruns' AS table_name, 'ProductionRunID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductionRunID IS NULL) AS null_count FROM productionruns
    UNION ALL SELECT 'productionruns' AS table_name, 'WorkOrderID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE WorkOrderID IS NULL) AS null_count FROM productionruns
    UNION ALL SELECT 'productionruns' AS table_name, 'ActualQuantity' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ActualQuantity IS NULL) AS null_count FROM productionruns
    UNION ALL SELECT 'productionruns' AS table_name, 'ScrapQuantity' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ScrapQuantity IS NULL) AS null_count FROM productionruns
    UNION ALL SELECT 'productionruns' AS table_name, 'RunDate' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE RunDate IS NULL) AS null_count FROM productionruns
    UNION ALL SELECT 'qualityinspections' AS table_name, 'InspectionID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE InspectionID IS NULL) AS null_count FROM qualityinspections
    UNION ALL SELECT 'qualityinspections' AS table_name, 'ProductionRunID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductionRunID IS NULL) AS null_count FROM qualityinspections
    UNION ALL SELECT 'qualityinspections' AS table_name, 'DefectType' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DefectType IS NULL) AS null_count FROM qualityinspections
    UNION ALL SELECT 'qualityinspections' AS table_name, 'DefectCount' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE DefectCount IS NULL) AS null_count FROM qualityinspections
    UNION ALL SELECT 'qualityinspections' AS table_name, 'InspectionDate' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE InspectionDate IS NULL) AS null_count FROM qualityinspections
    UNION ALL SELECT 'inventory' AS table_name, 'InventoryID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE InventoryID IS NULL) AS null_count FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'ProductID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE ProductID IS NULL) AS null_count FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'PlantID' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE PlantID IS NULL) AS null_count FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'QuantityOnHand' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE QuantityOnHand IS NULL) AS null_count FROM inventory
    UNION ALL SELECT 'inventory' AS table_name, 'LastUpdated' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE LastUpdated IS NULL) AS null_count FROM inventory
)
SELECT 'run-0001' AS run_id, table_name, column_name, row_count, null_count, TIMESTAMP '2026-12-01 00:00:00' AS logged_at FROM metrics
