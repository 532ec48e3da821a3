"""Gold tables of earlier batches, rebuilt from history and archive."""

from plantline import jobs


def test_restored_gold_agrees_with_the_run_log(spark, sf001):
    rows = jobs.gold_history_restore(spark, sf001).collect()
    assert len(rows) == 6 and all(r.agrees and r.row_count == r.logged_rows > 0 for r in rows)
    first = {r.table_name: r.total for r in rows if r.batch_id == jobs.FIRST_BATCH}
    gold = jobs.gold_production_daily(spark, sf001), jobs.gold_quality_daily(spark, sf001), jobs.gold_inventory_snapshot(spark, sf001)
    sums = [t.selectExpr(f"sum({c})").first()[0] for t, c in zip(gold, ("total_actual_qty", "total_defects", "qty_on_hand"))]
    assert list(first.values()) == sums
