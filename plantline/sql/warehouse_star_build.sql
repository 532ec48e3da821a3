SELECT 'dim_plant' AS object_name, 'dimension' AS object_kind, COUNT(*) AS row_count FROM dim_plant
UNION ALL SELECT 'dim_product', 'dimension', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_date', 'dimension', COUNT(*) FROM dim_date
UNION ALL SELECT 'fact_production_daily', 'fact', COUNT(*) FROM gold_production
UNION ALL SELECT 'fact_quality_daily', 'fact', COUNT(*) FROM gold_quality
UNION ALL SELECT 'fact_inventory_snapshot', 'fact', COUNT(*) FROM gold_inventory
UNION ALL SELECT 'vw_production_kpi_daily', 'view', COUNT(*) FROM kpi
