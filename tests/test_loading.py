"""Tests for loading text, SQL dump and census files, using synthetic valid and malformed data."""

import gzip
from pathlib import Path

import pytest

from horma.jobs.census import load_census
from horma.jobs.restore import (
    append_new_orders,
    dump_constraint_audit,
    load_dump_sales,
    restore_dump,
)
from horma.plans.dump_checks import delete_address_impact
from horma.sources.dump import parse_insert_tuples
from horma.sources.dump_schema import DUMP
from horma.sources.store import TableStore
from horma.sources.text_files import read_lines, split_lines, unpack
from horma.streaming.stock import DUMP_STOCK, start_dump_stock_stream
from tests.support import make_df, make_rows, settings, sorted_values, values

FILES_SCHEMA = "file_name string, content string"


def landing(tables, **files: list[str]) -> str:
    file_rows = [
        (name.replace("_", "/") + ".sql", "\n".join(lines))
        for name, lines in files.items()
    ]
    return tables(landing_files=make_rows("file_name content", *file_rows))


def parse_dump_text(spark, text: str):
    return parse_insert_tuples(
        split_lines(make_df(spark, FILES_SCHEMA, ("dump/a.sql", text)))
    )


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = [f"línea\r{n}" * (n % 5) for n in range(1, 400)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "in" / "small 100%.txt").write_bytes(b"only")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = sorted_values(read_lines(spark, tmp_path / "in"))
    expected = [("in/large.txt", n, line) for n, line in enumerate(lines, start=1)]
    assert actual == [*expected, ("in/small 100%.txt", 1, "only")]


def test_unpack_round_trips_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "in/../../out",
        "in/_hidden",
        "in/.dot",
        "in/a b+c%20:é",
        "in/deep/er.sql",
        "in/x.gz",
    ]
    unpack(
        make_df(spark, FILES_SCHEMA, *[(name, name) for name in names]),
        tmp_path / "root",
    )
    unpack(
        make_df(spark, FILES_SCHEMA, (names[0], "must not replace the first")),
        tmp_path / "root",
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    lines_df = read_lines(spark, tmp_path / "root" / "in")
    assert sorted_values(lines_df) == [(name, 1, name) for name in sorted(names)]


def test_parser_treats_quoted_null_and_delimiters_as_text(spark):
    line = r"INSERT INTO `t` VALUES ('a (b),(c);','d\'e','',NULL,'NULL',-01.50),('\\n\n\0\Z\x');"
    assert values(parse_dump_text(spark, line), "tuple_no fields") == [
        (1, ["a (b),(c);", "d'e", "", None, "NULL", "-01.50"]),
        (2, ["\\n\n\x00\x1ax"]),
    ]


def test_parser_does_not_truncate_long_lines_or_fields(spark):
    line = "INSERT INTO `t` VALUES ('" + "a\\'" * 100_000 + "')" + ",(1,'x')" * 50_000
    tuples_df = parse_dump_text(spark, f"{line};\n{line}")
    assert sorted_values(tuples_df.groupBy("line_no").max("tuple_no")) == [
        (1, 50_001),
        (2, 0),
    ]
    assert values(tuples_df.where("tuple_no = 1"), "fields") == [["a'" * 100_000]]


def test_dump_schema_defines_all_tables_and_keys():
    assert len(DUMP) == 20
    assert sum(bool(table.unique_key) for table in DUMP.values()) == 13
    assert sum(len(table.foreign_keys) for table in DUMP.values()) == 23


def test_restore_quarantines_bad_rows_and_overwrites_existing_tables(
    spark, tmp_path, output
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "a.sql").write_text(
        "INSERT INTO `marcas` VALUES (1,NULL),(01,'Sol'),(2);\nINSERT INTO `"
    )
    (dump_dir / "b.sql").write_text(
        "INSERT INTO `marcas` VALUES (1,'Luna');\nINSERT INTO `x` VALUES (1);"
    )
    TableStore(spark, output).replace({"marcas": spark.range(9)})

    load_summary_df = restore_dump(spark, dump_dir, output)

    assert values(load_summary_df.where("tuples > 0")) == [("marcas", 4, 2, 1, 1, 0, 3)]
    store = TableStore(spark, output)
    assert set(store) == {*DUMP, "quarantine", "load_account"}
    assert values(store["marcas"]) == [(1, "Sol")]
    assert sorted_values(store["quarantine"], "file_name line_no tuple_no reason") == [
        ("dump/a.sql", 1, 1, "invalid"),
        ("dump/a.sql", 1, 3, "invalid"),
        ("dump/a.sql", 2, 0, "broken_line"),
        ("dump/b.sql", 1, 1, "duplicate"),
        ("dump/b.sql", 2, 1, "unknown_table"),
    ]


def test_reloading_sales_removes_stale_month_partitions(spark, tables, output):
    for day in ("2024-01-31", "2025-03-01"):
        tuples = f"(1,'{day}','10:00:00',NULL,2,3),(1,'{day}','11:00:00',5,2,3)"
        line = f"INSERT INTO `ventas` VALUES {tuples};"
        loaded_df = load_dump_sales(spark, landing(tables, dump_a=[line]), output)
    assert values(loaded_df) == [(1, "2025-03-01", "10:00:00", None, 2, 3, "2025-03")]
    assert list(Path(output).glob("receipts/*/sale_month=2025-03"))
    assert values(TableStore(spark, output)["quarantine"], "tuple_no reason") == [
        (2, "duplicate")
    ]


def test_orders_are_appended_once_with_defaults_and_consecutive_ids(
    spark, tables, output
):
    insert_prefix = "INSERT INTO `pedidos` (`fecha_pedido`,`proveedor_id`"
    files = {
        "dump_a": [
            "INSERT INTO `pedidos` VALUES (7,1,'2025-01-01','Recibido'),(99,1,'x','Recibido');"
        ],
        "append_b": [
            insert_prefix + ") VALUES ('2025-02-01',4),('2025-02-01',4);",
            insert_prefix
            + ",`estatus`) VALUES ('2025-02-02',5,NULL),('2025-02-02',5,'RECIBIDO');",
        ],
    }
    append_new_orders(spark, landing(tables, **files), output)
    updated_source = landing(
        tables, **files, append_a=[insert_prefix + ") VALUES ('2025-03-01',6);"]
    )
    appended_df = append_new_orders(spark, updated_source, output)

    assert sorted_values(appended_df, "order_id supplier_id status") == [
        (8, 4, "Pendiente"),
        (9, 4, "Pendiente"),
        (10, 5, "Recibido"),
        (11, 6, "Pendiente"),
    ]
    store = TableStore(spark, output)
    assert sorted_values(store["pedidos"], "pedido_id") == [7, 8, 9, 10, 11]
    assert values(store["rejected_orders"], "line_no tuple_no reason") == [
        (2, 1, "invalid")
    ]


def test_audit_publishes_key_constraint_violations(spark, tables, output):
    lines = [
        "INSERT INTO `colores` VALUES (1,'Café'),(2,'cafe'),(3,'cafe ');",
        "INSERT INTO `direcciones` VALUES (1,'Sol','1',NULL,8),(2,'Sol','1',NULL,8);",
    ]
    dump_constraint_audit(spark, landing(tables, dump_a=lines), output)
    assert sorted_values(
        TableStore(spark, output)["violations"], "key_columns row_id value"
    ) == [
        ("id_colonia", "1", ["8"]),
        ("id_colonia", "2", ["8"]),
        ("nombre", "1", ["cafe"]),
        ("nombre", "2", ["cafe"]),
    ]


def test_address_delete_impact_counts_row_as_both_cascaded_and_blocking(spark, tables):
    lines = [
        "INSERT INTO `direcciones` VALUES (1,'Sol','1',NULL,1),(2,'Mar','2',NULL,1);",
        "INSERT INTO `sucursales` VALUES (1,'Centro',1,'');",
        "INSERT INTO `vendedores` VALUES (1,'a','b','c','1990-01-01',1,1,'','',1);",
        "INSERT INTO `ventas` VALUES (1,'2025-01-01','10:00:00',1,1,1);",
    ]
    impact_df = delete_address_impact(spark, landing(tables, dump_a=lines))
    assert sorted_values(impact_df) == [(1, 4, 4, 1, False), (2, 1, 1, 0, True)]


def test_census_columns_are_parsed_by_position(spark, tmp_path, output):
    census_dir = tmp_path / "counts"
    census_dir.mkdir()
    (census_dir / "north2010.csv").write_text(
        "Edad,Hombres ,Mujeres\n0, 5 ,6\n\nTotal,5,6\n"
    )
    (census_dir / "north2020.csv").write_text("0,7,7\n1,8,9")
    load_census(spark, census_dir, output)
    store = TableStore(spark, output)
    assert sorted_values(store["census_counts"]) == [
        ("north", 2010, 2, 0, 5, 6),
        ("north", 2020, 2, 1, 8, 9),
    ]
    bad_lines = values(store["quarantine"], "file_name line_no bad_line")
    assert bad_lines == [("counts/north2010.csv", 4, "Total,5,6")]
