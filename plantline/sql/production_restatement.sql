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
before AS (
    SELECT RunDate AS date, PlantID, ProductID, CAST(SUM(ActualQuantity) AS BIGINT) AS actual, CAST(SUM(ScrapQuantity) AS BIGINT) AS scrap
    FROM run_lineage GROUP BY ALL
),
after AS (
    SELECT date, PlantID, ProductID, CAST(SUM(ActualQuantity) AS BIGINT) AS actual, CAST(SUM(ScrapQuantity) AS BIGINT) AS scrap
    FROM lineage_now GROUP BY ALL
),
both_sides AS (
    SELECT date, PlantID, ProductID, MAX(old_actual) AS old_actual_qty, MAX(new_actual) AS new_actual_qty,
           MAX(old_scrap) AS old_scrap_qty, MAX(new_scrap) AS new_scrap_qty
    FROM (SELECT date, PlantID, ProductID, actual AS old_actual, NULL AS new_actual, scrap AS old_scrap, NULL AS new_scrap FROM before
          UNION ALL SELECT date, PlantID, ProductID, NULL, actual, NULL, scrap FROM after)
    GROUP BY ALL
)
SELECT * FROM both_sides
WHERE old_actual_qty IS DISTINCT FROM new_actual_qty OR old_scrap_qty IS DISTINCT FROM new_scrap_qty
