"""Test customer imports and auto-increment counters. All customers and dumps are synthetic."""

import pytest

from horma.jobs.customer_import import (
    BLOCKED_DELETES_TABLE,
    REFUSED,
    VALUES,
    import_into_dump,
)
from horma.jobs.edits import delete_from_dump
from horma.jobs.restore import append_orders
from horma.sources.counters import next_ids
from horma.sources.dump_schema import DUMP
from horma.sources.store import TableStore
from horma.sources.text_files import split_lines
from tests.support import make_df, sorted_values, stopping_at, values

DATABASE = """
CREATE TABLE `clientes` (
  `cliente_id` int unsigned NOT NULL AUTO_INCREMENT
) ENGINE=InnoDB AUTO_INCREMENT=3 DEFAULT CHARSET=utf8mb4;
CREATE TABLE `direcciones` (`id_direccion` int unsigned) AUTO_INCREMENT=100;
-- ) AUTO_INCREMENT=999;
INSERT INTO `municipios` VALUES ('09A','Centro','09');
INSERT INTO `colonias` VALUES (7,'ROMA','06700','09A'),(4,'Róma','06700','09a');
INSERT INTO `direcciones` VALUES (1,'Strauß','1','B',4),(2,'Sol','1',NULL,4);
INSERT INTO `clientes` VALUES (1,'A','B','C','1990-01-01',1,'','F','søren@example.test');
INSERT INTO `clientes` VALUES (9,'A','B','C','1990-01-01',1,'','F','idle@example.test');
INSERT INTO `ventas` VALUES (1,'2025-01-01','10:00:00',1,1,1);
INSERT INTO `pedidos` VALUES (5,1,'2025-01-01','Recibido'),(6,1,'2025-01-01','Recibido');
"""
DEFAULT_RECORD = dict.fromkeys(VALUES, "1") | {
    "neighborhood": "Roma",
    "postal_code": "06700",
    "municipality_code": "09A",
    "birth_date": "2000-01-01",
    "sex": "m",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "all.sql").write_text(DATABASE, encoding="utf-8")
    return tmp_path / "dump"


def records(spark, overrides_by_id: dict[int, dict]):
    schema = ", ".join(["customer_id long", *(f"{column} string" for column in VALUES)])
    rows = [
        (n, *(DEFAULT_RECORD | {"email": f"{n}@"} | overrides).values())
        for n, overrides in overrides_by_id.items()
    ]
    return make_df(spark, schema, *rows)


def test_import_matches_rejects_or_inserts_rows_without_reusing_ids(
    spark, folder, output
):
    customers_df = records(
        spark,
        {
            1: {"municipality_code": "99999", "sex": "?"},
            2: {"email": "idle@example.test", "ext_no": "12345678901"},
            3: {"email": "SOREN@example.test", "neighborhood": "Never added"},
            4: {"email": "idle@example.test", "street": "STRAUSS", "int_no": "b"},
            5: {"email": "Idle@example.test"},
            6: {"street": "Sol", "int_no": None},
            7: {"neighborhood": "Łas Águilas"},
            8: {"street": "Sol", "int_no": None},
            9: {"neighborhood": "las aguilas"},
        },
    )
    deletes_df = make_df(spark, "cliente_id long", 1, 9, 77)
    with stopping_at(2), pytest.raises(InterruptedError):
        import_into_dump(spark, folder, deletes_df, customers_df, output)
    for _ in range(2):
        assert sorted_values(
            import_into_dump(spark, folder, deletes_df, customers_df, output)
        ) == [
            (1, "orphan", None, None, None),
            (2, "invalid", None, None, None),
            (3, "duplicate", None, None, None),
            (4, "inserted", 10, 1, 4),
            (5, "duplicate", None, None, None),
            (6, "inserted", 11, 100, 4),
            (7, "inserted", 12, 101, 8),
            (8, "inserted", 13, 102, 4),
            (9, "inserted", 14, 101, 8),
        ]
    store = TableStore(spark, output)
    assert all(store[name].columns == DUMP[name].columns for name in DUMP)
    assert sorted_values(store["clientes"], "cliente_id") == [1, 10, 11, 12, 13, 14]
    assert sorted_values(store["colonias"], "nombre") == ["ROMA", "Róma", "Łas Águilas"]
    assert values(store[BLOCKED_DELETES_TABLE]) == [1]
    assert sorted_values(store[REFUSED].select("customer_id", "faults.rule")) == [
        (1, ["foreign_key"]),
        (2, ["length"]),
        (3, ["unique_key"]),
        (5, ["unique_key"]),
    ]

    latest_ids_df = make_df(spark, "cliente_id long", 13, 14)
    corrected_df = records(spark, {1: {}})
    assert values(
        import_into_dump(spark, folder, latest_ids_df, corrected_df, output)
    ) == [(1, "inserted", 15, 103, 4)]
    assert sorted_values(TableStore(spark, output)[REFUSED], "customer_id") == [2, 3, 5]


def test_auto_increment_does_not_reuse_deleted_order_id(spark, folder, output):
    store = delete_from_dump(spark, folder, [("pedidos", "6")], output)
    line = (
        "INSERT INTO `pedidos` (`fecha_pedido`,`proveedor_id`) VALUES ('2025-02-01',4);"
    )
    lines = split_lines(
        make_df(spark, "file_name string, content string", ("append/a.sql", line))
    )
    assert values(append_orders(lines, store, by_counter=True), "order_id") == [7]
    counters = next_ids(TableStore(spark, output))
    assert [counters[name] for name in ("pedidos", "direcciones", "marcas")] == [
        8,
        100,
        1,
    ]
