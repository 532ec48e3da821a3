counts AS (
    SELECT 'silver_workorders' AS table_name, COUNT(*) AS input_rows,
           COUNT(*) FILTER (WHERE NOT (r1 OR r2 OR r3)) AS clean_rows,
           COUNT(*) FILTER (WHERE r1 OR r2 OR r3) AS quarantined_rows
    FROM wo_flags
    UNION ALL
    SELECT 'silver_productionruns', COUNT(*), COUNT(*) FILTER (WHERE NOT (r4 OR r5 OR r6)),
           COUNT(*) FILTER (WHERE r4 OR r5 OR r6)
    FROM run_flags
    UNION ALL
    SELECT 'silver_qualityinspections', COUNT(*), COUNT(*) FILTER (WHERE NOT (r7 OR r8 OR r9)),
           COUNT(*) FILTER (WHERE r7 OR r8 OR r9)
    FROM insp_flags
    UNION ALL
    SELECT 'silver_inventory', COUNT(*), COUNT(*) FILTER (WHERE NOT (r10 OR r11 OR r12)),
           COUNT(*) FILTER (WHERE r10 OR r11 OR r12)
    FROM inv_flags
)
SELECT table_name, input_rows, clean_rows, quarantined_rows, input_rows - clean_rows - quarantined_rows AS undecided_rows
FROM counts
