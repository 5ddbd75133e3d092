"""Tests for the dump delete, rekey, repair and report jobs. All dumps are synthetic."""

from collections import defaultdict
from datetime import date
from graphlib import TopologicalSorter

import pytest

from horma.cli import main, open_inputs
from horma.functions.text import fold_constant
from horma.jobs import edits, housekeeping, repair
from horma.jobs.deletes import delete_model_restrict
from horma.jobs.reporting import (
    dump_report_run,
    publish_dump_reports,
    published_reports,
)
from horma.operators.constraints import verify_keys
from horma.sources.dump import load_tables
from horma.sources.dump_schema import DUMP
from horma.sources.retail import open_tables
from horma.sources.schema import get_parent_tables
from horma.sources.store import TableStore
from horma.sources.text_files import read_landing_lines
from tests.support import make_df, make_rows, sorted_values, stopping_at, values

PERSON = "'a','b','c','1990-01-01'"

# Dangling foreign keys: municipality 09002 (state), colonia 3 (municipality), SKU 2 (color), SKU 3
# (size), seller 3 (branch) and order 2 (supplier). SKU 4 is referenced only by a supplier offer.
SHOP = {
    "estados": "('09','Centro'),('ab','Norte')",
    "municipios": "('09001','Lago','09'),('09002','Rio','10'),('AB001','Sierra','ÁB')",
    "colonias": "(1,'a','1','09001'),(2,'b','1','09002'),(3,'c','1','77777'),(4,'d','1','ab001')",
    "direcciones": ",".join(f"({n},'Sol','{n}',NULL,{n})" for n in range(1, 5)),
    "clientes": ",".join(f"({n},{PERSON},{n},'','F','{n}')" for n in range(1, 5)),
    "sucursales": "(1,'Uno',1,''),(2,'Dos',2,'')",
    "vendedores": ",".join(f"({n},{PERSON},1,1,'','{n}',{n})" for n in range(1, 4)),
    "proveedores": "(7,'Piel',1,'','')",
    "marcas": "(1,'Sol')",
    "modelos": "(1,'Bota','',30,NULL,1),(2,'Tenis','',1,NULL,1),(3,'Zueco','',1,NULL,1)",
    "colores": "(1,'Rojo')",
    "tallas": "(1,5.5)",
    "inventario": "(1,1,1,1),(2,1,1,9),(3,9,1,1),(4,1,2,1),(5,1,3,1)",
    "inventario_sucursales": "(1,1,1,4),(2,1,2,8),(3,1,3,9)",
    "detalle_proveedores": "(7,4)",
    "pedidos": "(1,7,'2025-12-01','Cancelado'),(2,8,'2025-12-01','Cancelado')",
    "detalle_pedido": "(1,1,6,20)",
    "ventas": ",".join(
        f"({n},'2025-01-01','10:00:00',{total},{customer},{seller})"
        for n, (total, customer, seller) in enumerate(
            [(50, 1, 1), (50, 1, 2), (90, 2, 1), (10, 2, 3), (1, 3, 1)], 1
        )
    ),
    "detalle_ventas": "(1,1,3,50),(2,3,1,50)",
}

# Alternate spellings of a state and a colonia trigger merges that cascade to two supplier offers.
DUPLICATE_ROWS = {
    "estados": "('08','CÉNTRO')",
    "colonias": "(5,'Á','1','09001')",
    "direcciones": "(5,'Mar','1','B',5),(6,'mar','1','b',1),(7,'Sol','1',NULL,5)",
    "proveedores": "(6,'Piel',6,'','')",
    "detalle_proveedores": "(6,4)",
}
SHOP_DUMP, TWINS_DUMP = (
    "".join(f"INSERT INTO `{name}` VALUES {rows};\n" for name, rows in inserts.items())
    for inserts in (SHOP, DUPLICATE_ROWS)
)


@pytest.fixture
def dump(tmp_path) -> str:
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "shop.sql").write_text(SHOP_DUMP)
    return str(tmp_path / "dump")


def test_delete_from_dump_cascades_and_reports_rejected_requests(spark, dump, output):
    requests = [
        ("proveedores", "7"),
        ("proveedores", "7"),
        ("modelos", "2"),
        ("modelos", "3"),
    ]
    requests += [
        ("estados", "AB"),
        ("detalle_ventas", "2,3"),
        ("modelos", "x"),
        ("nada", "1"),
    ]
    store = edits.delete_from_dump(spark, dump, requests, output)
    assert sorted_values(store[edits.DELETED_ROWS_TABLE]) == [
        ("detalle_pedido", "1,1"),
        ("detalle_proveedores", "7,4"),
        ("detalle_ventas", "2,3"),
        ("inventario", "5"),
        ("modelos", "3"),
        ("pedidos", "1"),
        ("proveedores", "7"),
    ]
    assert sorted_values(store[edits.BLOCKING_ROWS_TABLE]) == [
        (("estados", "ab"), "direcciones", "4"),
        (("modelos", "2"), "detalle_proveedores", "7,4"),
    ]
    assert sorted_values(store[edits.UNKNOWN_REQUESTS_TABLE]) == [
        ("modelos", "x"),
        ("nada", "1"),
    ]
    assert all(store[name].columns == table.columns for name, table in DUMP.items())
    assert sorted_values(store["inventario"], "inventario_id") == [1, 2, 3, 4]
    assert values(store["detalle_ventas"]) == [(1, 1, 3, "50.00")]


def write_landing_dump(tables, **inserts: str) -> str:
    sql = "".join(
        f"INSERT INTO `{name}` VALUES {rows};\n" for name, rows in inserts.items()
    )
    return tables(landing_files=make_rows("file_name content", ("dump/all.sql", sql)))


def test_purge_targets_inactive_rows_and_reports_outcomes(spark, tables):
    sales = [(1, "2025-10-02", 1, 1), (2, "2025-10-01", 2, 1), (3, "2025-01-01", 1, 2)]
    source = write_landing_dump(
        tables,
        direcciones=SHOP["direcciones"],
        clientes=",".join(f"({n},{PERSON},{n},'','F','{n}')" for n in (1, 2, 3)),
        vendedores=f"(1,{PERSON},1,1,'','1',1),(2,{PERSON},1,4,'','2',1)",
        proveedores="(7,'Piel',1,'','')",
        pedidos="(1,7,'2025-12-01','Cancelado')",
        modelos="(1,'Bota','',30,NULL,1),(2,'Tenis','',1,NULL,1)",
        inventario="(1,1,1,1),(2,1,2,1)",
        ventas=",".join("({},'{}','10:00:00',1,{},{})".format(*sale) for sale in sales),
        detalle_ventas="(3,1,1,1)",
    )
    assert sorted_values(housekeeping.dump_delete_rows(spark, source)) == [
        ("clientes", "2", True, False, 1),
        ("clientes", "3", True, True, 0),
        ("detalle_ventas", "3,1", False, True, 0),
        ("direcciones", "2", True, False, 1),
        ("direcciones", "3", True, True, 0),
        ("direcciones", "4", True, False, 1),
        ("inventario", "2", False, True, 0),
        ("modelos", "1", True, False, 1),
        ("modelos", "2", True, True, 0),
        ("vendedores", "2", True, True, 0),
        ("ventas", "3", False, True, 0),
    ]


def test_rekey_renumbers_ids_by_rank_unless_blocked_or_taken(spark, tables):
    source = write_landing_dump(
        tables,
        marcas="(2,'Sol'),(5,'Mar')",
        modelos="(7,'Bota','',30,NULL,2)",
        clientes=f"(4,{PERSON},3,'','F','')",
        ventas="(1,'2025-01-01','10:00:00',1,4,9)",
    )
    assert sorted_values(housekeeping.dump_rekey_rows(spark, source)) == [
        ("clientes", 4, 1, "blocked", 4, [3], 1),
        ("marcas", 2, 1, "changed", 1, [], 1),
        ("marcas", 5, 2, "taken", 5, [], 0),
        ("modelos", 7, 1, "changed", 1, [1], 0),
    ]


def test_supplier_offer_blocks_model_delete_in_restored_dump(spark, dump, output):
    edits.delete_from_dump(spark, dump, [], output)
    result_df = delete_model_restrict(spark, open_inputs(spark, [output]))
    assert sorted_values(result_df, "model_id deleted skus_left") == [
        (1, False, 3),
        (2, False, 1),
        (3, True, 0),
    ]


def test_rekey_command_cascades_and_reports_rejected_requests(
    spark, dump, tmp_path, output
):
    reasons = {
        "clientes,1,50": "contradictory",
        "clientes,4,50": "contradictory",
        "clientes,4,51": "contradictory",
        "colores,1,9": "taken",
        "direcciones,1,50": "blocked",
        "estados,9,1": "unknown_row",
        "marcas,1,4294967296": "unfit_id",
        "modelos,9,10": "unknown_row",
    }
    lines = [
        "table_name,old_id,new_id",
        *reasons,
        *["inventario,1,0", "ventas,1,4294967295"] * 2,
    ]
    (tmp_path / "requests.csv").write_text("\n".join(lines))
    main(["rekey", dump, str(tmp_path / "requests.csv"), "--output", output])
    store = TableStore(spark, output)
    rejected = values(store[edits.REJECTED_REQUESTS_TABLE])
    assert {
        f"{name},{old},{new}": reason for name, old, new, reason in rejected
    } == reasons
    assert sorted_values(store["detalle_ventas"], "venta_id inventario_id") == [
        (2, 3),
        (2**32 - 1, 0),
    ]
    assert sorted_values(store["inventario_sucursales"], "inventario_id") == [0, 2, 3]


def reference_repair(
    tables: dict[str, list[dict]],
) -> tuple[list[tuple], dict[str, list]]:
    def normalize(value):
        return fold_constant(value) if isinstance(value, str) else value

    changes = []
    repaired = defaultdict(list)
    merge_targets = defaultdict(dict)
    for name in TopologicalSorter(get_parent_tables(DUMP)).static_order():
        table, survivors = DUMP[name], {}
        for key, original in sorted(
            ([row[c] for c in table.primary_key], row) for row in tables[name]
        ):
            key_text, row = ",".join(map(str, key)), dict(original)
            if any(
                normalize(row[fk.name]) not in merge_targets[fk.parent]
                for fk in table.foreign_keys
            ):
                changes.append((name, key_text, "orphan", None))
                continue
            for fk in table.foreign_keys:
                (row[fk.name],) = merge_targets[fk.parent][normalize(row[fk.name])] or [
                    row[fk.name]
                ]
            dedup_key = tuple(
                normalize(row[column])
                for column in table.unique_key or table.primary_key
            )
            survivor = None if None in dedup_key else survivors.get(dedup_key)
            merge_targets[name][normalize(key[0])] = survivor
            if survivor:
                changes.append((name, key_text, "merged", ",".join(map(str, survivor))))
                continue
            survivors[dedup_key] = key
            repaired[name].append(tuple(row.values()))
            changes += [(name, key_text, "repointed", None)] * (row != original)
    return changes, repaired


def test_repair_matches_row_by_row_reference(spark, small_chain, output):
    dump_df = make_df(
        spark,
        "file_name string, content string",
        ("dump/0.sql", SHOP_DUMP + TWINS_DUMP),
    )
    source = {
        "landing_files": open_tables(spark, small_chain)["landing_files"].union(dump_df)
    }
    loaded = load_tables(read_landing_lines(source, "dump"))
    with pytest.raises(ValueError, match="breaks a unique key"):
        verify_keys(DUMP, loaded)
    changes, expected = reference_repair(
        {name: loaded[name].toArrow().to_pylist() for name in DUMP}
    )
    assert {action for _, _, action, _ in changes} == {"orphan", "merged", "repointed"}

    result_df = repair.dump_repair_constraints(spark, source, output)
    assert sorted_values(result_df) == sorted(changes)
    store = TableStore(spark, output)
    assert all(sorted(store[name].collect()) == sorted(expected[name]) for name in DUMP)
    removed_df = store[repair.REMOVED_ROWS_TABLE].dropna(
        subset=["values", "broken_key"]
    )
    assert removed_df.count() == sum(
        action != "repointed" for _, _, action, _ in changes
    )


def test_each_report_depends_only_on_its_own_lookup_tables(spark, tables):
    source = tables(
        landing_files=make_rows("file_name content", ("dump/shop.sql", SHOP_DUMP))
    )
    reports = defaultdict(list)
    for report, cells in values(dump_report_run(spark, source)):
        reports[report] = sorted([*reports[report], "|".join(map(str, cells))])
    municipalities = ["09001|Lago|1|1.00%", "09002|Rio|1|1.00%", "AB001|Sierra|1|1.00%"]
    markup = ["1|1|1|1|Bota|20.00|30.00|50.000000|100.00%"]
    assert reports == {
        "above_average_customers": ["1|a b c|Centro|Lago|100.00"],
        "supplier_cancellations": ["7|Piel|1|1|100.00%|6"],
        "monthly_top_sellers": ["Jan|1|a b c|141.00"],
        "repeat_customer_rate": ["2|3|66.6667"],
        "dead_stock": ["Bota|4"],
        "multi_branch_customers": ["1|a b c|2|Uno; Dos"],
        "churn_risk_customers": [f"{n}|a b|2025-01-01|364" for n in (1, 2, 3)],
        "overstock_by_size": ["1|5.5|3|12|4.00|BAJO RIESGO"],
        "top_product_attributes": [
            "1|Modelo|1|Bota|4|100.00%",
            "2|||||",
            "3|Talla|1|5.5|3|75.00%",
            "4|||||",
            "5|Color|1|Rojo|4|100.00%",
        ],
        "highest_markup": markup,
        "lowest_markup": markup,
        "customers_by_municipality": municipalities,
        "customers_outside_branch_areas": municipalities,
    }


def test_interrupted_dump_report_run_reuses_completed_reports(
    spark, dump, tmp_path, output
):
    report_date = date(2025, 6, 30)
    with stopping_at(13), pytest.raises(InterruptedError):
        publish_dump_reports(spark, dump, output, report_date)
    with pytest.raises(LookupError):
        published_reports(spark, output, report_date)
    success_markers = set(tmp_path.rglob("_SUCCESS"))
    assert len(publish_dump_reports(spark, dump, output, report_date)) == 13
    assert len(set(tmp_path.rglob("_SUCCESS")) - success_markers) == 1
