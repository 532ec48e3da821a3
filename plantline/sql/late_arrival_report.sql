r AS (
    SELECT 'workorders' AS table_name, PlannedStartDate AS date, WorkOrderID AS id FROM workorders
    UNION ALL SELECT 'productionruns', RunDate, ProductionRunID FROM productionruns
    UNION ALL SELECT 'qualityinspections', InspectionDate, InspectionID FROM qualityinspections
    UNION ALL SELECT 'inventory', LastUpdated, InventoryID FROM inventory
),
rows_ AS (SELECT * FROM r WHERE date IS NOT NULL AND id IS NOT NULL),
days AS (SELECT table_name, date, COUNT(*) AS n FROM rows_ GROUP BY table_name, date)
SELECT d.table_name, d.date, d.n AS "rows",
       (SELECT COUNT(*) FROM rows_ x
        WHERE x.table_name = d.table_name AND x.date = d.date
          AND x.id > (SELECT MIN(y.id) FROM rows_ y WHERE y.table_name = d.table_name AND y.date >= d.date + 7)) AS late_rows
FROM days d
