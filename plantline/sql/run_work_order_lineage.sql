SELECT * FROM run_lineage
