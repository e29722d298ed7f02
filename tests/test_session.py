"""Work folders and lineage cuts use the checkpoint location the session names."""

from pyspark.sql import functions as F

from restock import session


def test_work_folders_live_under_the_session_checkpoint_dir(spark):
    base = spark.sparkContext.getCheckpointDir()
    assert base
    a = session.work_dir(spark, "reports")
    b = session.work_dir(spark, "reports")
    assert a.startswith(base) and b.startswith(base) and a != b


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    cut = session.cut_lineage(df)
    assert sorted(r[0] for r in cut.select("id").collect()) == list(range(100))
