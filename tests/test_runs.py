"""The audit run writes exactly what each audit job returns on its own."""

from cartwright.plans import runs
from cartwright.plans.catalog import find_job
from tests.conftest import data_dir


def test_data_quality_audit_run_matches_each_job(spark, tmp_path):
    tables = data_dir("odd")
    summary = {r["report"]: r for r in runs.data_quality_audit_run(spark, tables, str(tmp_path / "audit")).collect()}
    assert len(summary) == 14
    for name, row in summary.items():
        stored = spark.read.parquet(row["path"])
        expected = find_job(name)(spark, tables)
        assert stored.columns == expected.columns, name
        assert stored.count() == row["rows"] == expected.count(), name
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0, name
