workorders_now AS (
    SELECT WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate FROM workorders
    WHERE WorkOrderID NOT IN (SELECT WorkOrderID FROM workorders_changes WHERE WorkOrderID IS NOT NULL)
    UNION ALL
    SELECT DISTINCT WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate FROM workorders_changes c
    WHERE ChangeID = (SELECT MAX(ChangeID) FROM workorders_changes m WHERE m.WorkOrderID = c.WorkOrderID)
),
productionruns_now AS (
    SELECT ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate FROM productionruns
    WHERE ProductionRunID NOT IN (SELECT ProductionRunID FROM productionruns_changes WHERE ProductionRunID IS NOT NULL)
    UNION ALL
    SELECT DISTINCT ProductionRunID, WorkOrderID, ActualQuantity, ScrapQuantity, RunDate FROM productionruns_changes c
    WHERE ChangeID = (SELECT MAX(ChangeID) FROM productionruns_changes m WHERE m.ProductionRunID = c.ProductionRunID)
),
lineage_now AS (
    SELECT r.RunDate AS date, w.PlantID, w.ProductID, r.ActualQuantity, r.ScrapQuantity
    FROM productionruns_now r JOIN workorders_now w ON w.WorkOrderID = r.WorkOrderID
    WHERE w.PlannedQuantity > 0 AND w.PlannedEndDate >= w.PlannedStartDate AND r.ActualQuantity >= 0 AND r.ScrapQuantity >= 0
),
dates AS (SELECT DISTINCT date FROM lineage_now),
plants_at AS (
    SELECT d.date, t.PlantID, t.PlantName FROM dates d JOIN plants t ON t.PlantID NOT IN (
        SELECT PlantID FROM plants_changes c WHERE PlantID IS NOT NULL AND (d.date IS NULL OR CAST(c.ChangedAt AS DATE) <= d.date))
    UNION ALL
    SELECT date, PlantID, PlantName FROM (
        SELECT DISTINCT d.date, c.*, MAX(ChangeID) OVER (PARTITION BY d.date, PlantID) AS newest
        FROM dates d JOIN plants_changes c ON d.date IS NULL OR CAST(c.ChangedAt AS DATE) <= d.date
        WHERE PlantID IS NOT NULL)
    WHERE ChangeID = newest
),
products_at AS (
    SELECT d.date, t.ProductID, t.ProductName, t.Category FROM dates d JOIN products t ON t.ProductID NOT IN (
        SELECT ProductID FROM products_changes c WHERE ProductID IS NOT NULL AND (d.date IS NULL OR CAST(c.ChangedAt AS DATE) <= d.date))
    UNION ALL
    SELECT date, ProductID, ProductName, Category FROM (
        SELECT DISTINCT d.date, c.*, MAX(ChangeID) OVER (PARTITION BY d.date, ProductID) AS newest
        FROM dates d JOIN products_changes c ON d.date IS NULL OR CAST(c.ChangedAt AS DATE) <= d.date
        WHERE ProductID IS NOT NULL)
    WHERE ChangeID = newest
)
SELECT l.date, l.PlantID, p.PlantName, l.ProductID, r.ProductName, r.Category,
       CAST(SUM(l.ActualQuantity) AS BIGINT) AS total_actual_qty, CAST(SUM(l.ScrapQuantity) AS BIGINT) AS total_scrap_qty
FROM lineage_now l
LEFT JOIN plants_at p ON p.PlantID = l.PlantID AND p.date IS NOT DISTINCT FROM l.date
LEFT JOIN products_at r ON r.ProductID = l.ProductID AND r.date IS NOT DISTINCT FROM l.date
GROUP BY ALL
