SELECT DISTINCT i.InspectionID, i.ProductionRunID, i.InspectionDate, r.RunDate,
       CAST(r.RunDate - i.InspectionDate AS INTEGER) AS days_early
FROM insp_clean i JOIN runs_clean r ON i.ProductionRunID = r.ProductionRunID
WHERE i.InspectionDate IS NOT NULL AND r.RunDate IS NOT NULL AND i.InspectionDate < r.RunDate
