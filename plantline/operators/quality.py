"""Quality reports: defect rates, Pareto ranking, date anomalies, cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.labels import defect_class, plain_spellings
from plantline.functions.measures import ratio_or_null
from plantline.operators.ranking import rank_with_running_total


def defect_rate(daily_defects: DataFrame, daily_output: DataFrame) -> DataFrame:
    """Defects per unit produced per date, plant and product.

    Defects of all types are summed before meeting production, so each defect
    group finds at most one production row. NULL is a key value of its own.
    """
    defects = daily_defects.groupBy(F.col("InspectionDate").alias("date"), "PlantID", "ProductID").agg(
        F.sum("defects").alias("total_defects")
    )
    output = daily_output.groupBy(F.col("RunDate").alias("date"), "PlantID", "ProductID").agg(
        F.sum("actual").alias("total_actual_qty")
    )
    cond = [defects[k].eqNullSafe(output[k]) for k in ("date", "PlantID", "ProductID")]
    joined = defects.join(output, cond, "left")
    return joined.select(
        defects["date"].alias("date"),
        defects["PlantID"].alias("PlantID"),
        defects["ProductID"].alias("ProductID"),
        defects["total_defects"].alias("total_defects"),
        output["total_actual_qty"].alias("total_actual_qty"),
        ratio_or_null(defects["total_defects"], output["total_actual_qty"]).alias("defect_rate"),
    )


def defect_pareto(daily_defects: DataFrame) -> DataFrame:
    """Per plant, folded defect types ranked by defects with share and cumulative share.

    Ranks and running totals come from a range-partitioned ranking, so a plant
    with a huge number of distinct defect texts is spread over many tasks. The
    cumulative share is the running defect total divided by the plant total,
    which equals the running sum of shares without rounding drift.
    """
    per_type = (
        daily_defects.where(F.col("PlantID").isNotNull())
        .groupBy("PlantID", defect_class("DefectType").alias("defect_type"))
        .agg(F.sum("defects").alias("total_defects"))
    )
    ranked = rank_with_running_total(
        per_type, "PlantID", [F.col("total_defects").desc(), F.col("defect_type").asc()], "total_defects"
    )
    return ranked.select(
        "PlantID",
        "defect_type",
        "total_defects",
        "rank",
        ratio_or_null(F.col("total_defects"), F.col("group_total")).alias("share"),
        ratio_or_null(F.col("running_total"), F.col("group_total")).alias("cum_share"),
    )


def defect_type_spellings(inspections: DataFrame) -> DataFrame:
    """Every defect type as written, its number of inspections, and the usual spelling it stands for.

    Spellings belong together if they differ only in accents, invisible
    characters, case and white space at their ends. The one with most
    inspections is the usual one, the first in byte order among equals.
    Inspections are counted before anything else, so a common type is one row.
    """
    written = (
        inspections.where(F.col("DefectType").isNotNull())
        .groupBy(F.col("DefectType").alias("defect_type"))
        .agg(F.count("*").alias("inspections"))
        .withColumn("plain", plain_spellings("defect_type"))
    )
    first = F.min(F.struct(-F.col("inspections"), "defect_type"))
    usual = written.groupBy("plain").agg(first["defect_type"].alias("usual_spelling"))
    return written.join(usual, "plain").select("defect_type", "inspections", "usual_spelling")


def inspection_date_anomalies(clean_inspections: DataFrame, clean_runs: DataFrame) -> DataFrame:
    """Clean inspections dated before the run they inspect."""
    insp = clean_inspections.where(F.col("InspectionDate").isNotNull()).select(
        "InspectionID", "ProductionRunID", "InspectionDate"
    )
    runs = clean_runs.where(F.col("RunDate").isNotNull()).select("ProductionRunID", "RunDate").distinct()
    early = insp.join(runs, "ProductionRunID", "inner").where(F.col("InspectionDate") < F.col("RunDate"))
    return early.select(
        "InspectionID",
        "ProductionRunID",
        "InspectionDate",
        "RunDate",
        F.datediff("RunDate", "InspectionDate").cast("int").alias("days_early"),
    ).distinct()


def cascade_rejections(
    runs_annotated: DataFrame,
    inspections_annotated: DataFrame,
    all_workorders: DataFrame,
    all_runs: DataFrame,
) -> DataFrame:
    """Rows rejected only by the parent check, split by what happened to the parent.

    ``*_annotated`` are validation frames (rule flags ``_rule_0``..``_rule_2``);
    an undecided row rule (NULL) counts as not true.
    ``all_*`` are the parent tables before validation. A parent id that exists
    but has no clean row was rejected; one that does not exist is missing.
    """

    def only_parent_failed(df: DataFrame) -> DataFrame:
        not_true = [~F.coalesce(F.col(f"_rule_{i}"), F.lit(False)) for i in (0, 1)]
        return df.where(not_true[0] & not_true[1] & F.col("_rule_2"))

    def split(df: DataFrame, key: str, parents: DataFrame, table: str) -> DataFrame:
        known = parents.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
        state = (
            F.when(F.col(key).isNull(), "null_key")
            .when(F.col("_known").isNull(), "missing")
            .otherwise("rejected")
        )
        return (
            only_parent_failed(df)
            .select(key)
            .join(known, F.col(key) == F.col("_known"), "left")
            .groupBy(state.alias("parent_state"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "parent_state", "rows")
        )

    return split(runs_annotated, "WorkOrderID", all_workorders, "silver_productionruns").unionByName(
        split(inspections_annotated, "ProductionRunID", all_runs, "silver_qualityinspections")
    )
