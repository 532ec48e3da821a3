params AS (
    SELECT TIMESTAMP '2026-12-01 00:00:00' AS ingest_ts, TIMESTAMP '2026-12-01 00:00:00' AS run_ts
),
wo_flags AS (
    SELECT w.*,
           PlannedQuantity IS NULL AS r1,
           PlannedQuantity <= 0 AS r2,
           PlannedEndDate < PlannedStartDate AS r3
    FROM workorders w
),
wo_clean AS (
    SELECT WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate
    FROM wo_flags WHERE NOT (r1 OR r2 OR r3)
),
run_flags AS (
    SELECT r.*,
           ActualQuantity < 0 AS r4,
           ScrapQuantity < 0 AS r5,
           (r.WorkOrderID IS NULL OR NOT EXISTS (SELECT 1 FROM wo_clean w WHERE w.WorkOrderID = r.WorkOrderID)) AS r6
    FROM productionruns r
),
runs_clean AS (
    SELECT ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate
    FROM run_flags WHERE NOT (r4 OR r5 OR r6)
),
insp_flags AS (
    SELECT q.*,
           DefectCount IS NULL AS r7,
           DefectCount < 0 AS r8,
           (q.ProductionRunID IS NULL OR NOT EXISTS (SELECT 1 FROM runs_clean r WHERE r.ProductionRunID = q.ProductionRunID)) AS r9
    FROM qualityinspections q
),
insp_clean AS (
    SELECT InspectionID, ProductionRunID, DefectType, DefectCount, InspectionDate
    FROM insp_flags WHERE NOT (r7 OR r8 OR r9)
),
inv_flags AS (
    SELECT v.*,
           QuantityOnHand < 0 AS r10,
           (v.ProductID IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = v.ProductID)) AS r11,
           (v.PlantID IS NULL OR NOT EXISTS (SELECT 1 FROM plants p WHERE p.PlantID = v.PlantID)) AS r12
    FROM inventory v
),
inv_clean AS (
    SELECT InventoryID, ProductID, PlantID, QuantityOnHand, LastUpdated
    FROM inv_flags WHERE NOT (r10 OR r11 OR r12)
),
run_lineage AS (
    SELECT r.ProductionRunID, r.WorkOrderID, w.PlantID, w.ProductID, r.RunDate, r.ActualQuantity, r.ScrapQuantity
    FROM runs_clean r JOIN wo_clean w ON r.WorkOrderID = w.WorkOrderID
),
insp_lineage AS (
    SELECT i.InspectionID, i.ProductionRunID, l.WorkOrderID, l.PlantID, l.ProductID,
           i.InspectionDate, l.RunDate, i.DefectType, i.DefectCount
    FROM insp_clean i JOIN run_lineage l ON i.ProductionRunID = l.ProductionRunID
),
gold_production AS (
    SELECT l.RunDate AS date, l.PlantID, p.PlantName, l.ProductID, d.ProductName, d.Category,
           CAST(SUM(l.ActualQuantity) AS BIGINT) AS total_actual_qty,
           CAST(SUM(l.ScrapQuantity) AS BIGINT) AS total_scrap_qty
    FROM run_lineage l
    LEFT JOIN plants p ON l.PlantID = p.PlantID
    LEFT JOIN products d ON l.ProductID = d.ProductID
    GROUP BY ALL
),
gold_quality AS (
    SELECT l.InspectionDate AS date, l.PlantID, p.PlantName, l.ProductID, d.ProductName, l.DefectType,
           CAST(SUM(l.DefectCount) AS BIGINT) AS total_defects
    FROM insp_lineage l
    LEFT JOIN plants p ON l.PlantID = p.PlantID
    LEFT JOIN products d ON l.ProductID = d.ProductID
    GROUP BY ALL
),
gold_inventory AS (
    SELECT v.LastUpdated AS date, v.PlantID, p.PlantName, v.ProductID, d.ProductName, d.Category,
           CAST(SUM(v.QuantityOnHand) AS BIGINT) AS qty_on_hand
    FROM inv_clean v
    LEFT JOIN plants p ON v.PlantID = p.PlantID
    LEFT JOIN products d ON v.ProductID = d.ProductID
    GROUP BY ALL
),
dim_plant AS (
    SELECT DISTINCT PlantID, substring(PlantName, 1, 100) AS PlantName, substring(Location, 1, 100) AS Location
    FROM plants
),
dim_product AS (
    SELECT DISTINCT ProductID, substring(ProductName, 1, 100) AS ProductName, substring(Category, 1, 100) AS Category
    FROM products
),
dim_date AS (
    SELECT date,
           CAST(year(date) AS INTEGER) AS year,
           CAST(month(date) AS INTEGER) AS month,
           CAST(day(date) AS INTEGER) AS day,
           CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_num
    FROM (SELECT date FROM gold_production UNION SELECT date FROM gold_quality UNION SELECT date FROM gold_inventory)
),
kpi AS (
    SELECT f.date, d.year, d.month, f.PlantID, p.PlantName, f.ProductID, r.ProductName, r.Category,
           f.total_actual_qty, f.total_scrap_qty,
           CASE WHEN f.total_actual_qty = 0 THEN 0.0
                ELSE CAST(f.total_scrap_qty AS DOUBLE) / CAST(f.total_actual_qty AS DOUBLE) END AS scrap_rate
    FROM gold_production f
    LEFT JOIN dim_date d ON f.date = d.date
    LEFT JOIN dim_plant p ON f.PlantID = p.PlantID
    LEFT JOIN dim_product r ON f.ProductID = r.ProductID
)
