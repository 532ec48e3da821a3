SELECT 'gold_production_daily' AS table_name, 'total_actual_qty' AS measure,
       CAST((SELECT coalesce(SUM(ActualQuantity), 0) FROM run_lineage) AS BIGINT) AS lineage_total,
       CAST((SELECT coalesce(SUM(total_actual_qty), 0) FROM gold_production) AS BIGINT) AS gold_total,
       CAST((SELECT coalesce(SUM(total_actual_qty), 0) FROM gold_production) - (SELECT coalesce(SUM(ActualQuantity), 0) FROM run_lineage) AS BIGINT) AS difference
UNION ALL
SELECT 'gold_production_daily', 'total_scrap_qty',
       CAST((SELECT coalesce(SUM(ScrapQuantity), 0) FROM run_lineage) AS BIGINT),
       CAST((SELECT coalesce(SUM(total_scrap_qty), 0) FROM gold_production) AS BIGINT),
       CAST((SELECT coalesce(SUM(total_scrap_qty), 0) FROM gold_production) - (SELECT coalesce(SUM(ScrapQuantity), 0) FROM run_lineage) AS BIGINT)
UNION ALL
SELECT 'gold_quality_daily', 'total_defects',
       CAST((SELECT coalesce(SUM(DefectCount), 0) FROM insp_lineage) AS BIGINT),
       CAST((SELECT coalesce(SUM(total_defects), 0) FROM gold_quality) AS BIGINT),
       CAST((SELECT coalesce(SUM(total_defects), 0) FROM gold_quality) - (SELECT coalesce(SUM(DefectCount), 0) FROM insp_lineage) AS BIGINT)
UNION ALL
SELECT 'gold_inventory_snapshot', 'qty_on_hand',
       CAST((SELECT coalesce(SUM(QuantityOnHand), 0) FROM inv_clean) AS BIGINT),
       CAST((SELECT coalesce(SUM(qty_on_hand), 0) FROM gold_inventory) AS BIGINT),
       CAST((SELECT coalesce(SUM(qty_on_hand), 0) FROM gold_inventory) - (SELECT coalesce(SUM(QuantityOnHand), 0) FROM inv_clean) AS BIGINT)
