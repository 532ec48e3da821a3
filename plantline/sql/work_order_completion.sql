orders AS (SELECT DISTINCT WorkOrderID, PlannedQuantity, PlannedEndDate FROM wo_clean),
days AS (SELECT DISTINCT WorkOrderID, RunDate FROM runs_clean WHERE RunDate IS NOT NULL),
totals AS (
    SELECT d.WorkOrderID, d.RunDate, SUM(r.ActualQuantity - r.ScrapQuantity) AS good
    FROM days d JOIN runs_clean r ON r.WorkOrderID = d.WorkOrderID AND r.RunDate <= d.RunDate
    GROUP BY ALL
),
done AS (
    SELECT o.WorkOrderID, MIN(t.RunDate) AS completed_on
    FROM orders o JOIN totals t ON t.WorkOrderID = o.WorkOrderID AND t.good >= o.PlannedQuantity
    GROUP BY ALL
)
SELECT o.WorkOrderID, o.PlannedQuantity AS planned_qty, o.PlannedEndDate AS planned_end, d.completed_on,
       CAST(d.completed_on - o.PlannedEndDate AS INTEGER) AS days_late
FROM orders o LEFT JOIN done d ON d.WorkOrderID = o.WorkOrderID
