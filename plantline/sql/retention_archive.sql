SELECT 'workorders' AS table_name,
       COUNT(*) FILTER (WHERE NOT coalesce(PlannedStartDate < DATE '2026-10-01', false)) AS kept_rows,
       COUNT(*) FILTER (WHERE PlannedStartDate < DATE '2026-10-01') AS archived_rows
FROM workorders
UNION ALL SELECT 'productionruns', COUNT(*) FILTER (WHERE NOT coalesce(RunDate < DATE '2026-10-01', false)),
       COUNT(*) FILTER (WHERE RunDate < DATE '2026-10-01') FROM productionruns
UNION ALL SELECT 'qualityinspections', COUNT(*) FILTER (WHERE NOT coalesce(InspectionDate < DATE '2026-10-01', false)),
       COUNT(*) FILTER (WHERE InspectionDate < DATE '2026-10-01') FROM qualityinspections
UNION ALL SELECT 'inventory', COUNT(*) FILTER (WHERE NOT coalesce(LastUpdated < DATE '2026-10-01', false)),
       COUNT(*) FILTER (WHERE LastUpdated < DATE '2026-10-01') FROM inventory
