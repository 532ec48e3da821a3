versions AS (
    SELECT DISTINCT CAST(NULL AS BIGINT) AS ChangeID, CAST(NULL AS TIMESTAMP) AS changed, w.* FROM workorders w
    UNION ALL
    SELECT DISTINCT ChangeID, ChangedAt, WorkOrderID, ProductID, PlantID, PlannedQuantity, PlannedStartDate, PlannedEndDate
    FROM workorders_changes WHERE WorkOrderID IS NOT NULL
)
SELECT WorkOrderID, CAST(ROW_NUMBER() OVER v AS INTEGER) AS version, ProductID, PlantID, PlannedQuantity,
       PlannedStartDate, PlannedEndDate, changed AS valid_from, LEAD(changed) OVER v AS valid_to,
       ROW_NUMBER() OVER v = COUNT(*) OVER (PARTITION BY WorkOrderID) AS is_current
FROM versions
WINDOW v AS (PARTITION BY WorkOrderID ORDER BY ChangeID NULLS FIRST)
