SELECT 'plants' AS TableName, COUNT(*) AS TotalRows FROM plants
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'suppliers', COUNT(*) FROM suppliers
UNION ALL SELECT 'workorders', COUNT(*) FROM workorders
UNION ALL SELECT 'productionruns', COUNT(*) FROM productionruns
UNION ALL SELECT 'qualityinspections', COUNT(*) FROM qualityinspections
UNION ALL SELECT 'inventory', COUNT(*) FROM inventory
