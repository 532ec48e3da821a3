SELECT DISTINCT r.ProductionRunID, r.WorkOrderID, r.RunDate, w.PlannedStartDate, w.PlannedEndDate,
       CAST(CASE WHEN r.RunDate < w.PlannedStartDate THEN w.PlannedStartDate - r.RunDate
                 ELSE r.RunDate - w.PlannedEndDate END AS INTEGER) AS days_outside
FROM runs_clean r JOIN wo_clean w ON r.WorkOrderID = w.WorkOrderID
WHERE r.RunDate IS NOT NULL AND (r.RunDate < w.PlannedStartDate OR r.RunDate > w.PlannedEndDate)
