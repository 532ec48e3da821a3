rows_by_id AS (
    SELECT 'plants' AS table_name, PlantID AS id, COUNT(*) AS row_count,
           COUNT(DISTINCT (PlantID, PlantName, Location)) AS distinct_versions FROM plants GROUP BY 2
    UNION ALL SELECT 'products', ProductID, COUNT(*), COUNT(DISTINCT (ProductID, ProductName, Category)) FROM products GROUP BY 2
    UNION ALL SELECT 'suppliers', SupplierID, COUNT(*), COUNT(DISTINCT (SupplierID, SupplierName, Region)) FROM suppliers GROUP BY 2
    UNION ALL SELECT 'workorders', WorkOrderID, COUNT(*),
           COUNT(DISTINCT (WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate)) FROM workorders GROUP BY 2
    UNION ALL SELECT 'productionruns', ProductionRunID, COUNT(*),
           COUNT(DISTINCT (ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate)) FROM productionruns GROUP BY 2
    UNION ALL SELECT 'qualityinspections', InspectionID, COUNT(*),
           COUNT(DISTINCT (InspectionID, ProductionRunID, DefectType, DefectCount, InspectionDate)) FROM qualityinspections GROUP BY 2
    UNION ALL SELECT 'inventory', InventoryID, COUNT(*),
           COUNT(DISTINCT (InventoryID, ProductID, PlantID, QuantityOnHand, LastUpdated)) FROM inventory GROUP BY 2
)
SELECT table_name, CAST(id AS BIGINT) AS id, row_count, distinct_versions FROM rows_by_id WHERE row_count >= 2
