import pytest

INTERNAL = (
    "node component a b row best judged_url rule_host digest removed removed_id line_key kept copies copy taken taken_id "
    "size place block chance whole bucket keep_id group_size fingerprint text_hash kept_id kept_hash low root page ids decoded "
    "lines_removed _own _text hash level path unnamed term count piece span value"
).split()


@pytest.fixture
def table(spark):
    """Makes a documents table with columns named like those that operators use inside."""

    def make(rows, schema="doc_id bigint, text string, source string"):
        from pyspark.sql import functions as F

        return spark.createDataFrame(rows, schema).withColumns({name: F.lit("own") for name in INTERNAL})

    return make
