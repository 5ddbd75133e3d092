"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each is stored in a `sql` folder next to the code it specifies. They are written for clarity rather
than scale, and the tests validate the Spark code against them. Two macros keep them short:

- `{{name}}` inlines another definition as a subquery.
- `{{a over b to 2}}` is a / b, exactly rounded to two decimals; DuckDB's `/` would return a double.
"""

import re
from decimal import Decimal
from functools import cache
from pathlib import Path


def has_definition(name: str) -> bool:
    return name in _files()


def get_definition(name: str) -> str:
    """Return the expanded SQL for the function `name`. It expects views named after the tables."""
    return expand_macros(_files()[name].read_text(encoding="utf-8"))


def expand_macros(sql: str) -> str:
    """Expand the rounded-division and subquery macros in a SQL string."""
    sql = re.sub(
        r"\{\{([^{}]+) over ([^{}]+) to (\d)\}\}", _expand_rounded_quotient, sql
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_definition(match[1])})", sql
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _expand_rounded_quotient(shorthand: re.Match) -> str:
    numerator, divisor = (
        f"(({shorthand[n]})::DECIMAL(30, 2) * 100)::HUGEINT" for n in (1, 2)
    )
    scale = int(shorthand[3])
    scaled_quotient = f"{numerator} * {10 ** (scale + 1)} // nullif({divisor}, 0)"
    return f"round(({scaled_quotient})::DECIMAL(28, 0) * {Decimal(1).scaleb(-scale - 1):f}, {scale})"
