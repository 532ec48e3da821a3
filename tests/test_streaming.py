"""Streaming jobs: result equals the batch tables, and a restart counts nothing twice.

The arrival files are written by the test from the smallest tables.
"""

from pyspark.sql import functions as F

from plantline import schemas as S
from plantline.plans.model import DEFAULT_RUN_TS, FactoryModel
from plantline.session import fresh_workspace
from plantline.sources.lake import Lake
from plantline.sources.tables import read_source
from plantline.streaming import inspections as matching
from plantline.streaming import inventory as inv_stream
from plantline.streaming import production as prod_stream
from plantline.streaming import quality as quality_stream


def land(spark, folder, table, inbox, files=6):
    id_col = S.ID_COLUMN[table]
    read_source(spark, folder, table).repartitionByRange(files, id_col).write.parquet(inbox)


def stream(spark, table, inbox, per_trigger=1):
    return spark.readStream.schema(S.SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", per_trigger).parquet(inbox)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_production_stream_survives_a_restart(spark, sf001):
    ws = fresh_workspace(spark, "stream-test")
    land(spark, sf001, S.PRODUCTIONRUNS, f"{ws}/inbox")
    model = FactoryModel.from_folder(spark, sf001)
    lake = Lake(spark, f"{ws}/lake")
    clean = model.workorders.clean()
    # First start: stop after two micro-batches.
    q = prod_stream.start_production_stream(lake, stream(spark, S.PRODUCTIONRUNS, f"{ws}/inbox"), clean,
                                            f"{ws}/ckpt", available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    # Restart from the same checkpoint and drain the rest.
    q = prod_stream.start_production_stream(lake, stream(spark, S.PRODUCTIONRUNS, f"{ws}/inbox"), clean, f"{ws}/ckpt")
    q.awaitTermination()
    got = prod_stream.current_production(lake, model.sources.plants, model.sources.products)
    assert rows(got) == rows(model.gold_production)


def test_quality_stream_survives_a_restart(spark, sf001):
    ws = fresh_workspace(spark, "stream-quality-test")
    land(spark, sf001, S.QUALITYINSPECTIONS, f"{ws}/inbox")
    model = FactoryModel.from_folder(spark, sf001)
    lake = Lake(spark, f"{ws}/lake")
    q = quality_stream.start_quality_stream(lake, stream(spark, S.QUALITYINSPECTIONS, f"{ws}/inbox"),
                                            model.run_lineage, f"{ws}/ckpt", available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    got = quality_stream.stream_quality_daily(
        lake, stream(spark, S.QUALITYINSPECTIONS, f"{ws}/inbox", 2), model.bronze(S.PRODUCTIONRUNS),
        model.bronze(S.WORKORDERS), model.sources.plants, model.sources.products, f"{ws}/ckpt",
    )
    assert rows(got) == rows(model.gold_quality)


def test_inventory_stream_routes_every_row_once(spark, sf001):
    ws = fresh_workspace(spark, "stream-inv-test")
    land(spark, sf001, S.INVENTORY, f"{ws}/inbox")
    model = FactoryModel.from_folder(spark, sf001)
    lake = Lake(spark, f"{ws}/lake")
    src = stream(spark, S.INVENTORY, f"{ws}/inbox")
    q = inv_stream.start_inventory_stream(lake, src, model.sources.plants, model.sources.products,
                                          f"{ws}/ckpt", DEFAULT_RUN_TS, available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    inv_stream.stream_inventory_validation(
        lake, stream(spark, S.INVENTORY, f"{ws}/inbox"), model.sources.plants, model.sources.products,
        f"{ws}/ckpt", DEFAULT_RUN_TS,
    )
    got = inv_stream.routed_inventory(lake)
    expected = model.inventory.routed().select(*inv_stream.OUTPUT)
    assert rows(got) == rows(expected)
    assert got.where(F.col("status") == "undecided").count() == model.inventory.undecided().count()




def arrive(spark, inbox, table, lines):
    schema = S.SOURCE_SCHEMAS[table]
    rows = spark.createDataFrame([tuple(line) for line in lines], ", ".join(f"{f.name} string" for f in schema))
    rows.select([F.col(f.name).cast(f.dataType) for f in schema]).coalesce(1).write.mode("append").parquet(inbox)


def test_inspections_wait_for_their_runs_over_a_restart(spark):
    ws = fresh_workspace(spark, "stream-matching-test")
    lake = Lake(spark, f"{ws}/lake")
    orders = spark.createDataFrame([(1,)], "WorkOrderID bigint")
    inboxes = {S.QUALITYINSPECTIONS: f"{ws}/inspections", S.PRODUCTIONRUNS: f"{ws}/runs"}

    def go_on():
        streams = [stream(spark, table, inbox) for table, inbox in inboxes.items()]
        matching.start_matching(lake, *streams, orders, f"{ws}/ckpt").awaitTermination()
        return {(r.InspectionID, r.status, r.WorkOrderID, str(r.RunDate)): r.n for r in
                matching.end_matching(lake).groupBy("InspectionID", "status", "WorkOrderID", "RunDate").agg(F.count("*").alias("n")).collect()}

    arrive(spark, inboxes[S.PRODUCTIONRUNS], S.PRODUCTIONRUNS, [(10, 1, 5, 0, "2026-01-01")])
    early = [(2, 20, "x", 1, "2026-01-01")] * 2 + [(3, 30, "x", 1, "2026-01-01"), (4, 40, "x", 0, "2026-01-01")]
    arrive(spark, inboxes[S.QUALITYINSPECTIONS], S.QUALITYINSPECTIONS,
           [(1, 10, "x", 1, "2026-01-05"), *early, (5, None, "x", 1, "2026-01-01"), (6, 20, "x", 1, None), (7, 10, "x", -1, "2026-01-05")])
    alone = {(5, "unmatched", None, "None"): 1, (6, "unmatched", None, "None"): 1, (1, "matched", 1, "2026-01-01"): 1}
    assert go_on() == alone | {(2, "unmatched", None, "None"): 2, (3, "unmatched", None, "None"): 1, (4, "unmatched", None, "None"): 1}

    # Run 20 comes on the last day allowed, 30 a day too late, and 40 has no clean work order.
    late = [(20, 1, 5, 0, "2026-01-08"), (30, 1, 5, 0, "2026-01-09"), (40, 9, 5, 0, "2026-01-02")]
    arrive(spark, inboxes[S.PRODUCTIONRUNS], S.PRODUCTIONRUNS, late)
    arrive(spark, inboxes[S.PRODUCTIONRUNS], S.PRODUCTIONRUNS, late)
    settled = alone | {(2, "matched", 1, "2026-01-08"): 2, (3, "unmatched", None, "None"): 1, (4, "unmatched", None, "None"): 1}
    assert go_on() == settled
    assert go_on() == settled
