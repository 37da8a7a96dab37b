"""Tests that overwriting an output table preserves its previous versions."""

import pytest
from pyspark.sql import functions as F

from tallylog.sources.output import Output
from tests.support import collect_tuples


def test_overwritten_tables_are_archived_by_version(spark, tmp_path):
    out = Output(spark, tmp_path)
    first = out.save("counts", spark.range(2))
    (tmp_path / "counts" / "_remarks.txt").write_text("added by hand")
    second = out.save("counts", first.withColumn("id", F.col("id") + 10))
    assert sorted(collect_tuples(second)) == [(10,), (11,)]
    assert out.save("counts", second.limit(0)).isEmpty()

    archive = tmp_path / "_replaced" / "counts"
    assert sorted(collect_tuples(spark.read.parquet(str(archive)))) == [
        (0, 1),
        (1, 1),
        (10, 2),
        (11, 2),
    ]
    assert (archive / "version=1" / "_remarks.txt").read_text() == "added by hand"


def test_overwrite_leaves_no_stale_partitions(spark, tmp_path):
    out = Output(spark, tmp_path)
    df = spark.range(3).withColumn("part", F.col("id"))
    out.save("counts", df, "part")
    assert collect_tuples(out.save("counts", df.filter("id = 1"), "part")) == [(1, 1)]
    assert out.save("counts", df.limit(0), "part").isEmpty()


def test_failed_write_preserves_current_version(spark, tmp_path):
    out = Output(spark, tmp_path)
    out.save("counts", spark.range(2))
    failing_df = spark.range(2).filter(
        F.assert_true(F.col("id") < 1, "no luck").isNull()
    )
    with pytest.raises(Exception, match="no luck"):
        out.save("counts", failing_df)
    assert sorted(collect_tuples(spark.read.parquet(out.path("counts")))) == [
        (0,),
        (1,),
    ]
    assert out.folder.children() == ["counts"]
