"""Tests for the sales mart when no table qualifies for an automatic broadcast join."""

import re

from horma.jobs.mart import ORPHAN_LINES_TABLE, build_sales_mart
from horma.sources.store import TableStore
from tests.support import (
    assert_matches_reference_sql,
    before_storing,
    make_rows,
    sorted_values,
)


def test_sale_lines_are_shuffled_twice_without_text_columns(
    at_scale, tables, output, capsys
):
    source = tables(
        receipt_lines=make_rows(
            "sale_id sku_id", (1, 1), (1, 9), (2, 1), (3, 1), (8, 1), (None, 1)
        ),
        receipts=make_rows(
            "sale_id customer_id seller_id", (1, 1, 1), (2, 2, 2), (3, 9, 3)
        ),
        sellers=make_rows("seller_id branch", (1, "Centro"), (2, "Centro "), (3, None)),
        shoppers=make_rows("customer_id neighborhood_id", (1, 1), (2, 2)),
        neighborhoods=make_rows("neighborhood_id", 1, 2),
        skus=[{}],
        shoe_models=[{}],
    )
    with before_storing(
        lambda df: "sale_month" in df.columns and df.explain("formatted")
    ):
        mart_df = build_sales_mart(at_scale, source, output)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    sale_line_shuffles = [
        columns for columns in shuffle_inputs if "subtotal" in columns
    ]
    assert len(sale_line_shuffles) == 2
    assert not re.search(
        r"(model|brand|color|branch|municipality|state)#", "".join(sale_line_shuffles)
    )
    assert_matches_reference_sql(mart_df, "build_sales_mart", source)
    orphan_lines_df = TableStore(at_scale, output)[ORPHAN_LINES_TABLE]
    assert sorted_values(orphan_lines_df, "sale_id") == [None, 8]
