SELECT 'plants' AS table_name, '2026-12-01' AS batch_id, COUNT(*) AS row_count FROM plants
UNION ALL SELECT 'products', '2026-12-01', COUNT(*) FROM products
UNION ALL SELECT 'suppliers', '2026-12-01', COUNT(*) FROM suppliers
UNION ALL SELECT 'workorders', '2026-12-01', COUNT(*) FROM workorders
UNION ALL SELECT 'productionruns', '2026-12-01', COUNT(*) FROM productionruns
UNION ALL SELECT 'qualityinspections', '2026-12-01', COUNT(*) FROM qualityinspections
UNION ALL SELECT 'inventory', '2026-12-01', COUNT(*) FROM inventory
