import pytest

from tests.comparing import assert_rows
from tierflow.sources.warehouse import Description, Warehouse, sort_layers


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_scratch(spark, "test", with_catalog=True)


def test_layer_schema_is_trimmed_or_falls_back_to_default(spark):
    warehouse = Warehouse(
        spark, "/tables", {"bronze": " raw ", "silver": " "}, default_schema="shared"
    )
    assert [warehouse.schema_of(layer) for layer in ("bronze", "silver", "gold")] == [
        "raw",
        "shared",
        "shared",
    ]
    assert warehouse.table("bronze", "trips").path == "/tables/raw/trips"


def test_layers_are_sorted_and_validated():
    assert sort_layers(["gold", "bronze"]) == ["bronze", "gold"]
    with pytest.raises(ValueError, match="layers"):
        sort_layers(["tin"])


def test_registers_table_and_column_descriptions_in_catalog(spark, warehouse, frame):
    warehouse.replace_table(
        "gold",
        "shops",
        frame([(1,)], "id int"),
        Description("All shops.", {"id": "A shop's id."}),
    )
    table_name = warehouse.catalog_name("gold", "shops")
    assert spark.catalog.getTable(table_name).description == "All shops."
    assert [column.description for column in spark.catalog.listColumns(table_name)] == [
        "A shop's id."
    ]


def test_view_reflects_table_rebuilds_even_with_added_columns(spark, warehouse, frame):
    warehouse.replace_table("gold", "shops", frame([(1,), (2,)], "id int"))
    warehouse.create_view(
        "gold",
        "even",
        f"SELECT id FROM {warehouse.catalog_name('gold', 'shops')} WHERE id % 2 = 0",
    )
    view_name = warehouse.catalog_name("gold", "even")
    assert_rows(spark.table(view_name), [(2,)])
    warehouse.replace_table("gold", "shops", frame([(4,)], "id int"))
    assert_rows(spark.table(view_name), [(4,)])
    warehouse.replace_table("gold", "shops", frame([(6, "a")], "id int, name string"))
    assert_rows(spark.table(view_name), [(6,)])


def test_drop_table_is_idempotent(spark, warehouse, frame):
    warehouse.replace_table("bronze", "shops", frame([(1,)], "id int"))
    for _ in range(2):
        warehouse.drop_table("bronze", "shops")
    assert not spark.catalog.tableExists(warehouse.catalog_name("bronze", "shops"))


def test_does_not_replace_or_drop_managed_table_with_same_name(
    spark, warehouse, frame, tmp_path
):
    spark.sql(f"CREATE SCHEMA {warehouse.schema_of('gold')} LOCATION '{tmp_path}'")
    table_name = warehouse.catalog_name("gold", "shops")
    frame([(1,)], "id int").write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not registered"):
        warehouse.replace_table("gold", "shops", frame([(2,)], "id int"))
    with pytest.raises(ValueError, match="not registered"):
        warehouse.drop_table("gold", "shops")
    assert_rows(spark.table(table_name), [(1,)])


def test_free_storage_retains_current_files_and_files_from_other_runs(
    spark, warehouse, frame
):
    Warehouse(spark, warehouse.root, warehouse.schemas).replace_table(
        "gold", "shops", frame([(1,)], "id int")
    )
    stale_table = warehouse.replace_table("gold", "shops", frame([(2,)] * 10, "id int"))
    table = warehouse.replace_table("gold", "shops", frame([(3,)] * 100, "id int"))
    assert (stale_table.free_storage(), table.stored_rows()) == (0, 111)
    assert table.free_storage() > 0
    assert (
        table.free_storage(),
        table.stored_rows(),
        len(table.expired_folders()),
    ) == (0, 101, 1)
    assert_rows(spark.table(warehouse.catalog_name("gold", "shops")), [(3,)] * 100)


def test_dropped_table_can_be_vacuumed_and_recreated(spark, warehouse, frame):
    warehouse.replace_table("bronze", "shops", frame([(1,)], "id int"))
    warehouse.drop_table("bronze", "shops")
    dropped_table = warehouse.table("bronze", "shops")
    assert dropped_table.free_storage() > 0 and dropped_table.stored_rows() == 0
    warehouse.replace_table("bronze", "shops", frame([(2,)], "id int"))
    assert_rows(spark.table(warehouse.catalog_name("bronze", "shops")), [(2,)])
