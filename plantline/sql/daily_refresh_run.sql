SELECT 'bronze' AS stage, 'bronze_plants' AS table_name, COUNT(*) AS row_count FROM plants
UNION ALL SELECT 'bronze', 'bronze_products', COUNT(*) FROM products
UNION ALL SELECT 'bronze', 'bronze_suppliers', COUNT(*) FROM suppliers
UNION ALL SELECT 'bronze', 'bronze_workorders', COUNT(*) FROM workorders
UNION ALL SELECT 'bronze', 'bronze_productionruns', COUNT(*) FROM productionruns
UNION ALL SELECT 'bronze', 'bronze_qualityinspections', COUNT(*) FROM qualityinspections
UNION ALL SELECT 'bronze', 'bronze_inventory', COUNT(*) FROM inventory
UNION ALL SELECT 'silver', 'silver_workorders', COUNT(*) FROM wo_clean
UNION ALL SELECT 'silver', 'silver_productionruns', COUNT(*) FROM runs_clean
UNION ALL SELECT 'silver', 'silver_qualityinspections', COUNT(*) FROM insp_clean
UNION ALL SELECT 'silver', 'silver_inventory', COUNT(*) FROM inv_clean
UNION ALL SELECT 'silver', 'silver_plants', COUNT(*) FROM plants
UNION ALL SELECT 'silver', 'silver_products', COUNT(*) FROM products
UNION ALL SELECT 'silver', 'silver_suppliers', COUNT(*) FROM suppliers
UNION ALL SELECT 'silver', 'silver_workorders_quarantine', COUNT(*) FROM wo_flags WHERE r1 OR r2 OR r3
UNION ALL SELECT 'silver', 'silver_productionruns_quarantine', COUNT(*) FROM run_flags WHERE r4 OR r5 OR r6
UNION ALL SELECT 'silver', 'silver_qualityinspections_quarantine', COUNT(*) FROM insp_flags WHERE r7 OR r8 OR r9
UNION ALL SELECT 'silver', 'silver_inventory_quarantine', COUNT(*) FROM inv_flags WHERE r10 OR r11 OR r12
UNION ALL SELECT 'gold', 'gold_production_daily', COUNT(*) FROM gold_production
UNION ALL SELECT 'gold', 'gold_quality_daily', COUNT(*) FROM gold_quality
UNION ALL SELECT 'gold', 'gold_inventory_snapshot', COUNT(*) FROM gold_inventory
UNION ALL SELECT 'warehouse', 'dim_plant', COUNT(*) FROM dim_plant
UNION ALL SELECT 'warehouse', 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'warehouse', 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'warehouse', 'fact_production_daily', COUNT(*) FROM gold_production
UNION ALL SELECT 'warehouse', 'fact_quality_daily', COUNT(*) FROM gold_quality
UNION ALL SELECT 'warehouse', 'fact_inventory_snapshot', COUNT(*) FROM gold_inventory
UNION ALL SELECT 'warehouse', 'vw_production_kpi_daily', COUNT(*) FROM kpi
