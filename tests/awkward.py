"""A small retail dataset of edge cases: ties, hot keys, orphan ids, boundary dates and unusual text.

All names, contacts, passwords and malformed files in it are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from horma.functions.enums import STATUSES
from horma.sources.dump_schema import DUMP
from horma.sources.schema import Field
from tests.support import make_rows

TODAY = date(2025, 12, 31)
AGES = (
    -40,
    -1,
    0,
    1,
    2,
    3,
    30,
    31,
    89,
    90,
    91,
    179,
    180,
    181,
    271,
    272,
    364,
    365,
    366,
    730,
    900,
)
AMOUNTS = ("-20.00", "0", "0.50", "10.00", "10.00", "20.00", "33.33", "12000.50")
QUANTITIES = (-2, 0, 1, 1, 1, 2, 3, 7)
NAMES = (
    "Ana",
    "ANA",
    "Ána",
    "Ána",
    " Ana ",
    "Anna",
    "Peña",
    "Pena",
    "Peño",
    "Li",
    "",
    "Zoë",
)
MODELS = (
    "Botín",
    "BOTIN",
    "Botín ",
    "Tenis Sol",
    "tenis sol",
    "Mocasín",
    "Mono\nsin",
    "50%_",
)
COLORS = ("Café", "café", "Añil", "Marrón", "Cofe 👞", "")
CODES = ("09010", "09017", "09002", "9010", "15001", "15002")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_people_tables(rng),
        **_generate_product_tables(rng),
        **_generate_transaction_tables(rng),
        "row_updates": _generate_updates(rng),
        "landing_files": make_rows(
            "file_name content",
            *_generate_dump_files(rng),
            *_generate_order_files(rng),
            *_generate_census_files(rng),
        ),
    }


def _id(rng: random.Random, count: int) -> int:
    """Return a skewed random id: 1 about a third of the time, and occasionally a nonexistent id."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, count + 2)


def _random_date(rng: random.Random) -> date:
    return TODAY - timedelta(days=rng.choice(AGES))


def _random_status(rng: random.Random) -> str:
    status = rng.choice(STATUSES[:2] * 2 + STATUSES)
    return rng.choice([status, status, status.upper(), status.lower()])


def _generate_people_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice

    def random_person() -> dict:
        return {
            **{part: pick(NAMES) for part in ("first_name", "surname1", "surname2")},
            "birth_date": pick(
                ["1900-01-01", "1925-12-31", "1990-05-05", "1990-05-05", "2026-01-01"]
            ),
            "phone": pick(["", "0000000000", f"55{rng.randrange(40)}"]),
            "email": pick(
                ["", *(f"{name}{rng.randrange(9)}@mail.example" for name in NAMES)]
            ),
        }

    neighborhoods = [
        (
            n,
            pick(NAMES[:4]),
            pick(["01000", ""]),
            pick(CODES),
            pick(NAMES),
            pick(["09", "09", "15"]),
        )
        for n in range(1, 21)
    ]
    return {
        "neighborhoods": make_rows(
            "neighborhood_id name postal_code municipality_code municipality state_code",
            *neighborhoods,
        ),
        "shoppers": [
            {
                "customer_id": n,
                **random_person(),
                "sex": pick("FMfm"),
                "ext_no": pick(["12", "007", "12-B", ""]),
                "int_no": pick([None, "", " ", "4"]),
                "neighborhood_id": _id(rng, 20),
            }
            for n in range(1, 61)
        ],
        "sellers": [
            {
                "seller_id": n,
                **random_person(),
                "branch_id": pick([1, 2, 3, 10]),
                "branch": pick(["Sur", "SUR", "Súr", "Valle"]),
                "branch_neighborhood_id": pick([2, 3, 99]),
            }
            for n in range(1, 11)
        ],
    }


def _generate_product_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    sizes = ("2.0", "2.5", "12.5", "7.0")
    return {
        "shoe_models": make_rows(
            "model_id name list_price brand_id",
            *[
                (n, pick(MODELS), pick(AMOUNTS + ("99999999.99",)), n // 4)
                for n in range(1, 26)
            ],
        ),
        "skus": make_rows(
            "sku_id size_id size model_id color_id color",
            *[
                (n, _id(rng, 6), pick(sizes), _id(rng, 25), _id(rng, 6), pick(COLORS))
                for n in [*range(1, 41), *range(50, 60)]
            ],
        ),
        "branch_stock": make_rows(
            "stock_id branch_id branch sku_id quantity",
            *[
                (
                    n,
                    pick([1, 2, 3, 10, 11]),
                    pick(NAMES),
                    _id(rng, 40),
                    pick(QUANTITIES),
                )
                for n in range(1, 101)
            ],
            (200, 1, "Sur", 999, 2**31 - 1),
        ),
    }


def _generate_transaction_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    sale_id_offset = 2**33
    receipt_line_keys = sorted(
        {(sale_id_offset + _id(rng, 250), _id(rng, 40)) for _ in range(900)}
    )
    purchase_line_keys = sorted({(_id(rng, 60), _id(rng, 100)) for _ in range(250)})
    return {
        "receipts": make_rows(
            "sale_id sale_date total customer_id seller_id",
            *[
                (
                    sale_id_offset + n,
                    _random_date(rng),
                    pick([None, *AMOUNTS]),
                    _id(rng, 60),
                    _id(rng, 10),
                )
                for n in range(1, 251)
            ],
        ),
        "receipt_lines": make_rows(
            "sale_id sku_id quantity subtotal",
            *[
                (*key, pick(QUANTITIES), pick(AMOUNTS * 4 + ("99999999.99",)))
                for key in receipt_line_keys
            ],
        ),
        "purchase_orders": make_rows(
            "order_id supplier_id supplier order_date status",
            *[
                (n, _id(rng, 15), pick(NAMES), _random_date(rng), _random_status(rng))
                for n in range(1, 60)
            ],
            (60, 2, "Ana", TODAY, "Extraviado"),
        ),
        "purchase_lines": make_rows(
            "order_id stock_id quantity unit_cost",
            *[
                (*key, pick(QUANTITIES), pick(AMOUNTS + ("0.01",)))
                for key in purchase_line_keys
            ],
        ),
    }


def _generate_updates(rng: random.Random) -> list[dict]:
    pick = rng.choice
    start = datetime(2026, 1, 1)
    updates = []
    for step in range(400):
        update = {
            "seq": 7 * step - 20,
            "new_status": pick(
                [_random_status(rng)] * 12 + [None, "", " Confirmado", "Perdido"]
            ),
            "changed_at": start
            + timedelta(hours=step, milliseconds=rng.randrange(10**7)),
            "arrived_at": start + timedelta(days=step // 20 + pick([0] * 8 + [1, 9])),
            "actor": pick([None, "almacén@store.example"]),
            "order_id": pick([None, _id(rng, 60), _id(rng, 60)]),
            "stock_id": pick([None, _id(rng, 100), _id(rng, 100)]),
            "new_quantity": pick([None, *QUANTITIES]),
        }
        updates += [update] * pick([1] * 9 + [3])
    rng.shuffle(updates)
    return updates


# SQL literals as they appear in a dump, as (valid, invalid) lists per domain.
_DUMP_VALUES = {
    "id": (
        ["1", "1", "2", "3", "4", "5", "'6'", "007", "4294967295"],
        ["-1", "4294967296", "1.0"],
    ),
    "quantity": (["0", "-32768", "32767", "'5'"], ["32768", "1.5", "9" * 25, "'+1'"]),
    "money": (["0", "-1.5", "99999999.99", "'10.50'"], ["123456789", "1.234", "'1e3'"]),
    "size": (["2", "2.0", "12.5"], ["100", "2.25"]),
    "date": (
        ["'2024-02-29'", "'0001-01-01'", "'2025-12-31'"],
        ["'2025-02-29'", "'0000-01-01'"],
    ),
    "time": (
        ["'00:00:00'", "'23:59:59'"],
        ["'24:00:00'", "'1:00:00'", r"'12:00:00\n'"],
    ),
    "sex": (["'F'", "'m'"], ["'X'", "' F'"]),
    "status": (["'Pendiente'", "'EN CAMINO'", "'cancelado'"], ["'Perdido'", "1"]),
    "text": (
        [
            "''",
            "'é'",
            "'E'",
            "'é'",
            "'e '",
            "09",
            r"'\''",
            r"'\\n'",
            r"'\0\Z'",
            "'👞👞'",
            "'),'",
        ],
        ["'NULL'", "'a (b),(c); \\r\\n\\q\rd '", "'" + "ñ" * 300 + "'"],
    ),
}


def _generate_tuples(rng: random.Random, fields: list[Field], count: int) -> str:
    def random_value(field: Field) -> str:
        valid, invalid = _DUMP_VALUES[field.domain.kind]
        return rng.choice(valid if rng.random() < 0.95 else [*invalid, "NULL", "''"])

    lengths = [len(fields)] * 20 + [1, len(fields) + 1]
    rows = (
        [*map(random_value, fields), "1"][: rng.choice(lengths)] for _ in range(count)
    )
    return ",".join(f"({','.join(row)})" for row in rows)


def _to_file_content(rng: random.Random, lines: list[str]) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice([line_ending, ""])


def _generate_dump_files(rng: random.Random) -> list[tuple[str, str]]:
    files = [
        ("dump/empty.sql", ""),
        ("notes/dump/a.sql", "INSERT INTO `marcas` VALUES (77,'x');"),
    ]
    for name in ("a.sql", "B.sql", "_c d+%41.sql", "año/x:[1].sql"):
        lines = [
            f"INSERT INTO `{table.name}` VALUES {_generate_tuples(rng, list(table.fields), 4)};"
            for table in DUMP.values()
        ]
        statement = rng.choice(lines)
        lines += [
            "",
            f"-- {statement}",
            f"{statement} ",
            statement[:-5],
            "INSERT INTO `stray` VALUES (1,NULL);",
            "INSERT INTO `marcas` (`marca_id`,`nombre`) VALUES (9,'x');",
            "INSERT INTO `marcas` VALUES (9,'it''s');",
        ]
        rng.shuffle(lines)
        files.append((f"dump/{name}", _to_file_content(rng, lines)))
    return files


def _generate_order_files(rng: random.Random) -> list[tuple[str, str]]:
    order_id, supplier, order_date, status = DUMP["pedidos"].fields
    field_lists = [
        [supplier, order_date],
        [status, order_date, supplier],
        [supplier, status],
        [supplier, order_date, order_date],
        [order_id, supplier, order_date],
    ]
    files = []
    for name in ("b.sql", "a.sql"):
        lines = [
            f"INSERT INTO `{table}` ({','.join(f'`{field.name}`' for field in fields)}) "
            f"VALUES {_generate_tuples(rng, fields, 12)};"
            for fields in field_lists
            for table in ("pedidos", "ventas")
        ]
        lines += [
            "INSERT INTO `pedidos` VALUES (1,1,'2025-01-01','Pendiente');",
            lines[0][:-1],
        ]
        files.append((f"append/{name}", _to_file_content(rng, lines)))
    return files


def _generate_census_files(rng: random.Random) -> list[tuple[str, str]]:
    edge_case_lines = [
        "",
        "  ",
        "\t",
        "Total,5,5",
        "3,*,4",
        "4,5",
        " 07 , 1,2 ",
        "1,2,3,",
        '"1",2,3',
        "1,1234567890,1",
    ]
    files = [
        ("census/2010.csv", "h\n1,1,1"),
        ("census/09zero2020.csv", "h\n1,0,0\n31,0,0"),
    ]
    names = [
        "09a2010",
        "09a2020",
        "09a2015",
        "09A2020",
        "15 é/x2010",
        "15 é/x2020",
        "_7772010",
        "09b",
    ]
    for name in names:
        labels = [rng.randrange(104) for _ in range(70)] + [0, 1, 100, 101]
        lines = [
            f"{n},{rng.choice([0, 3, 999999999])},{rng.randrange(3)}" for n in labels
        ]
        lines += edge_case_lines
        rng.shuffle(lines)
        header = rng.choice(["﻿Edad,Hombres ,Mujeres", "0,1,2", ""])
        files.append((f"census/{name}.csv", _to_file_content(rng, [header, *lines])))
    return files
