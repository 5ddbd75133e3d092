from datetime import timedelta

import pytest

from horma.catalog import queries
from horma.cli import main
from horma.recipes.scalars import stamped_stock_totals
from tests.support import write_to_inbox, make_rows, values


def test_every_query_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_words = capsys.readouterr().out.split()
    assert all(
        name in help_words and query.__doc__ for name, query in queries().items()
    )


def test_report_reads_job_output(spark, tables, tmp_path, output):
    source = tables(
        purchase_orders=[{}],
        purchase_lines=[{"quantity": 6}],
        branch_stock=[{"quantity": 4}],
    )
    main(
        [
            "run",
            "confirm_pending_orders",
            "--input",
            source,
            "--output",
            output,
            "--order-id",
            "1",
        ]
    )
    save_path = str(tmp_path / "saved")
    main(
        [
            "run",
            "purchase_order_stock",
            "--input",
            source,
            "--input",
            output,
            "--save",
            save_path,
        ]
    )
    assert values(spark.read.parquet(save_path), "status on_hand") == [
        ("Confirmado", 10)
    ]


def test_sql_queries_restored_dump(spark, tmp_path, output, capsys):
    (tmp_path / "dump").mkdir()
    # The customer and address are synthetic test data.
    (tmp_path / "dump" / "all.sql").write_text(
        "INSERT INTO `estados` VALUES ('09','Centro');\n"
        "INSERT INTO `municipios` VALUES ('09001','Lago','09');\n"
        "INSERT INTO `colonias` VALUES (1,'Alba','01000','09001');\n"
        "INSERT INTO `direcciones` VALUES (3,'Sol','12','B',1);\n"
        "INSERT INTO `clientes` VALUES (1,'a','b','c','1990-01-01',3,'','F','');\n"
    )
    main(["restore", str(tmp_path / "dump"), "--output", output])
    main(["sql", "SELECT customer_address(1) AS address", "--input", output])
    assert "Sol 12 Int.B, Alba, CP 01000, Lago, Centro" in capsys.readouterr().out


def test_commands_run_on_tables_restored_from_backup(spark, tables, tmp_path, output):
    source = tables(
        **dict.fromkeys(
            ["shoe_models", "skus", "branch_stock", "receipts", "receipt_lines"], [{}]
        ),
        **dict.fromkeys(["purchase_orders", "purchase_lines"], [{}]),
    )
    input_path, backup_path, ledger_path = (
        str(tmp_path / name) for name in ("given", "all.sql", "ledger")
    )
    spark.sql("SELECT 1L sale_id, 'X' model, '' color, '5' size").write.parquet(
        input_path
    )

    def run_and_load(*args: str):
        main([*args, "--save", save_path := str(tmp_path / args[0])])
        return spark.read.parquet(save_path)

    main(["backup", backup_path, "--input", source])
    main(["restore-backup", backup_path, "--output", output])
    assert values(
        run_and_load("search", input_path, "--input", output), "pairs branch_ids"
    ) == [(1, [1])]
    purge_args = [
        "purge",
        "--deleted-receipts",
        input_path,
        "--output",
        str(tmp_path / "stats"),
    ]
    assert values(
        run_and_load("correct-sales", *purge_args, "--input", output), "units"
    ) == [0]
    confirm_args = ["confirm_pending_orders", "--at", "2026-01-02", "--input", output]
    main(["run", *confirm_args, "--output", ledger_path])
    main(["compact", ledger_path])
    snapshot_df = run_and_load("as-of", ledger_path, "purchase_orders", "2026-01-01")
    assert values(snapshot_df, "status") == ["Pendiente"]


def test_follow_processes_inbox_files(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    write_to_inbox(inbox, "receipts", [{}])
    main(
        [
            "follow",
            "customer-spells",
            str(inbox),
            "--output",
            output,
            "--as-of",
            "2026-06-01",
        ]
    )
    save_path = str(tmp_path / "saved")
    main(["spells", output, "--as-of", "2026-06-01", "--save", save_path])
    assert values(spark.read.parquet(save_path), "outcome") == ["lapsed"]


def test_stock_totals_include_session_user_and_timestamp(spark, tables):
    source = tables(branch_stock=make_rows("stock_id quantity", (1, 5), (2, -1)))
    row = stamped_stock_totals(spark, source).first()
    now, user = spark.sql("SELECT localtimestamp(), current_user()").first()
    assert (row["on_hand"], row["taken_by"], row["taken_on"]) == (
        4,
        user,
        row["taken_at"].date(),
    )
    assert timedelta(0) <= now - row["taken_at"] < timedelta(minutes=5)
