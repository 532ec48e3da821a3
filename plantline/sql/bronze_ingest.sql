SELECT 'plants' AS source_table, 'bronze_plants' AS target_table, COUNT(*) AS row_count FROM plants
UNION ALL SELECT 'products', 'bronze_products', COUNT(*) FROM products
UNION ALL SELECT 'suppliers', 'bronze_suppliers', COUNT(*) FROM suppliers
UNION ALL SELECT 'workorders', 'bronze_workorders', COUNT(*) FROM workorders
UNION ALL SELECT 'productionruns', 'bronze_productionruns', COUNT(*) FROM productionruns
UNION ALL SELECT 'qualityinspections', 'bronze_qualityinspections', COUNT(*) FROM qualityinspections
UNION ALL SELECT 'inventory', 'bronze_inventory', COUNT(*) FROM inventory
