held AS (
    SELECT 'plants' AS table_name, PlantID AS id FROM plants
    UNION ALL SELECT 'products' AS table_name, ProductID AS id FROM products
    UNION ALL SELECT 'workorders' AS table_name, WorkOrderID AS id FROM workorders
    UNION ALL SELECT 'productionruns' AS table_name, ProductionRunID AS id FROM productionruns
    UNION ALL SELECT 'qualityinspections' AS table_name, InspectionID AS id FROM qualityinspections
    UNION ALL SELECT 'inventory' AS table_name, InventoryID AS id FROM inventory
),
fed AS (
    SELECT 'plants' AS table_name, PlantID AS id, ChangeID FROM plants_changes
    UNION ALL SELECT 'products' AS table_name, ProductID AS id, ChangeID FROM products_changes
    UNION ALL SELECT 'workorders' AS table_name, WorkOrderID AS id, ChangeID FROM workorders_changes
    UNION ALL SELECT 'productionruns' AS table_name, ProductionRunID AS id, ChangeID FROM productionruns_changes
    UNION ALL SELECT 'qualityinspections' AS table_name, InspectionID AS id, ChangeID FROM qualityinspections_changes
    UNION ALL SELECT 'inventory' AS table_name, InventoryID AS id, ChangeID FROM inventory_changes
),
changed AS (SELECT DISTINCT table_name, id FROM fed WHERE id IS NOT NULL),
names AS (SELECT UNNEST(['plants', 'products', 'workorders', 'productionruns', 'qualityinspections', 'inventory']) AS table_name)
SELECT n.table_name,
       (SELECT COUNT(*) FROM changed c WHERE c.table_name = n.table_name
           AND (c.table_name, c.id) NOT IN (SELECT (table_name, id) FROM held)) AS ids_added,
       (SELECT COUNT(*) FROM changed c WHERE c.table_name = n.table_name
           AND (c.table_name, c.id) IN (SELECT (table_name, id) FROM held)) AS ids_updated,
       (SELECT COUNT(DISTINCT ChangeID) FROM fed f WHERE f.table_name = n.table_name AND f.id IS NULL) AS rejected_changes,
       (SELECT COUNT(*) FROM changed c WHERE c.table_name = n.table_name)
           + (SELECT COUNT(*) FROM held h WHERE h.table_name = n.table_name
              AND (h.table_name, h.id) NOT IN (SELECT (table_name, id) FROM changed)) AS row_count,
       (SELECT MAX(ChangeID) FROM fed f WHERE f.table_name = n.table_name) AS new_mark
FROM names n
