"""Published tables: opened by name in another session, replaced whole, never mixed with other tables."""

import pytest

from cartwright.operators import revenue
from cartwright.plans import inputs, lasting, sales
from cartwright.sources import published
from tests.conftest import data_dir


def test_clean_tables_outlast_the_session_and_are_replaced(spark, tmp_path):
    folder, root = data_dir("sf0.001"), f"file://{tmp_path}/tables"
    assert published.published_tables(spark, root) == {}
    lasting.publish_clean_tables(spark, data_dir("odd"), root)
    lasting.publish_clean_tables(spark, folder, root)
    lasting.publish_clean_tables(spark, folder, root)
    later = spark.newSession()
    for name in lasting.DATED_BY:
        later.sql(f"DROP TABLE default.{name}")  # the names are gone, as after a restart; the data stays
    published.open_tables(later, root)
    for name, rebuilt in {"clean_sales_orders": inputs.clean_sales, "valid_sales": inputs.valid_sales, "clean_products": inputs.clean_products, "clean_inventory": inputs.clean_inventory}.items():
        stored, wanted = later.table(f"default.{name}"), rebuilt(spark, folder)
        assert stored.dtypes == wanted.dtypes
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, wanted.collect()))
    report = revenue.revenue_by_year(later.table("default.valid_sales")).collect()
    assert report == sales.revenue_by_year(spark, folder).collect()
    for name in lasting.DATED_BY:
        later.sql(f"DROP TABLE default.{name}")


def test_a_table_of_the_same_name_is_left_alone(spark, tmp_path):
    root = f"file://{tmp_path}/tables"
    spark.range(3).write.mode("overwrite").saveAsTable("default.kept_numbers")
    with pytest.raises(ValueError, match="another table"):
        published.publish(spark, {"kept_numbers": spark.range(5)}, root)
    assert spark.table("default.kept_numbers").count() == 3
    spark.sql("DROP TABLE default.kept_numbers")


def test_description_counts_rows_and_dates(spark):
    found = {r.table_name: (r.row_count, r.dated_rows) for r in lasting.persistent_clean_tables(spark, data_dir("sf0.001")).collect()}
    orders = inputs.clean_sales(spark, data_dir("sf0.001"))
    assert found["clean_sales_orders"] == (orders.count(), orders.where("order_dt is not null").count())
    assert list(found) == list(lasting.DATED_BY)
