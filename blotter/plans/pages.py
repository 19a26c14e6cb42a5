"""Parse homicide totals from agencies' statistics pages.

A page's first table has year-to-date totals and its second has annual totals; the current year's
total comes from a separate JSON response. Pages are parsed independently, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import html
from blotter.functions.json import parse_json_strict
from blotter.functions.sql import named_exprs, text
from blotter.operators.layout import evaluate_once, spread
from blotter.operators.ordering import with_lag_columns
from blotter.storage.scratch import materialize

# Time of day used for `as_of` timestamps (11:59 AM).
AS_OF_TIME = (11, 59, 0)
# Month names used in a page's date label.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

SNAPSHOT_COLUMNS = ["snapshot_id", "agency_id", "fetched_at"]
FETCH_ORDER = ["fetched_at", "snapshot_id"]

_INTEGER_CELL = text(r"(?U)\A\s*([0-9]+)\s*\z")
_DAY_LABEL = text(r"(?U)\A\s*([a-zA-Z]+)\s+([0-9]{1,2})\s*\z")
_STATUS = """CASE
    WHEN years IS NULL OR ytd_years IS NULL OR annual_years IS NULL OR as_of IS NULL
        OR annual_values IS NULL OR ytd_values IS NULL THEN 'unreadable'
    WHEN year(fetched_at) - 1 != array_max(annual_years) THEN 'rollover'
    WHEN size(annual_values) != size(years) - 1 THEN 'annual_mismatch'
    WHEN size(ytd_values) != size(ytd_years)
        OR size(array_distinct(ytd_years)) != size(ytd_years) THEN 'ytd_mismatch'
    ELSE 'ok'
END"""


def parse_stats_pages(pages: DataFrame) -> DataFrame:
    """Parse each snapshot into arrays in page order and add a validation `status`.

    `years` (from all tables, newest first), `ytd_years`, `annual_years`, `as_of`, `annual_values`
    and `ytd_values` are each null if any of their inputs is missing or malformed. The status is
    `unreadable`, `rollover` (page not yet updated for the new year), `annual_mismatch`,
    `ytd_mismatch` or `ok`.
    """
    tables = html.tables("html")
    year_cells = f"filter({html.extract_cell_texts('t', 'thead', 'th')}, head -> startswith(head, '2'))"
    cells = evaluate_once(
        spread(pages)
        .selectExpr(*SNAPSHOT_COLUMNS, "api_json", f"{tables} AS tables")
        .selectExpr(
            *SNAPSHOT_COLUMNS,
            f"transform(tables, t -> {_parse_integers(year_cells)}) AS headers",
            f"get({html.extract_cell_texts('get(tables, 0)', 'tbody', 'th')}, 0) AS label",
            f"{html.extract_cell_texts('get(tables, 0)', 'tbody', 'td')} AS ytd_cells",
            f"{html.extract_cell_texts('get(tables, 1)', 'tbody', 'td')} AS annual_cells",
            f"{parse_json_strict('api_json', 'struct<total:bigint>')}.total AS current_total",
        )
    )
    prior_ytd_cells = (
        "filter(ytd_cells, (c, place) -> place > size(ytd_cells) - size(ytd_years))"
    )
    ytd = f"IF(ytd_years IS NULL, NULL, concat(array(current_total), {_parse_integers(prior_ytd_cells)}))"
    parsed_pages = (
        cells.selectExpr(
            "*",
            f"sort_array(array_distinct({_complete('flatten(headers)')}), false) AS years",
            f"{_complete('get(headers, 0)')} AS ytd_years",
        )
        .selectExpr(
            "*", f"{_parse_integers('annual_cells')} AS annual", f"{ytd} AS ytd"
        )
        .selectExpr(
            *SNAPSHOT_COLUMNS,
            "years",
            "ytd_years",
            f"{_complete('get(headers, 1)')} AS annual_years",
            f"{_parse_as_of('label', 'years[0]')} AS as_of",
            f"{_complete('annual')} AS annual_values",
            f"{_complete('ytd')} AS ytd_values",
        )
    )
    return evaluate_once(parsed_pages).selectExpr("*", f"{_STATUS} AS status")


def totals_by_year(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per valid snapshot and year, with its `annual` total, `ytd` total or both.

    Annual totals are matched by position to the page's years, skipping the newest, regardless of
    the annual table's own header.
    """
    ytd = "get(ytd_values, int(array_position(ytd_years, year)) - 1)"
    return (
        parsed_pages.filter("status = 'ok'")
        .selectExpr("*", "posexplode(years) AS (place, year)")
        .selectExpr(
            *SNAPSHOT_COLUMNS,
            "int(year) AS year",
            "as_of",
            "get(annual_values, place - 1) AS annual",
            f"{ytd} AS ytd",
        )
        .filter("annual IS NOT NULL OR ytd IS NOT NULL")
    )


def candidate_totals(parsed_pages: DataFrame) -> DataFrame:
    """Return each snapshot's `as_of`, latest year-to-date `total` and `status`."""
    latest_ytd = (
        "get(ytd_values, int(array_position(ytd_years, array_max(ytd_years))) - 1)"
    )
    return parsed_pages.selectExpr(
        *SNAPSHOT_COLUMNS, "as_of", f"{latest_ytd} AS total", "status"
    )


def annual_revisions(totals: DataFrame) -> DataFrame:
    """Find snapshots whose annual total for a year differs from the agency's previous value."""
    annual_totals = materialize(
        totals.filter("annual IS NOT NULL").select(*SNAPSHOT_COLUMNS, "year", "annual")
    )
    return (
        with_lag_columns(
            annual_totals, ["agency_id", "year"], FETCH_ORDER, old_annual="annual"
        )
        .filter("annual != old_annual")
        .selectExpr(
            "snapshot_id",
            "year",
            "agency_id",
            "fetched_at",
            "old_annual",
            "annual AS new_annual",
        )
    )


def latest_annual_totals(totals: DataFrame) -> DataFrame:
    """Return `homicides` per agency and year from the latest snapshot with that annual total."""
    return (
        totals.filter("annual IS NOT NULL")
        .groupBy("agency_id", "year")
        .agg(
            *named_exprs(homicides=f"max_by(annual, struct({', '.join(FETCH_ORDER)}))")
        )
    )


def _parse_integers(cells: str) -> str:
    """Build SQL that parses non-empty cells as integers, with null for malformed values."""
    parsed_integer = (
        f"try_cast(nullif(regexp_extract(filled, {_INTEGER_CELL}), '') AS BIGINT)"
    )
    return f"transform(array_remove({cells}, ''), filled -> {parsed_integer})"


def _complete(array_expr: str) -> str:
    """Build SQL that returns the array, or null if it is empty or contains a null.

    Nulls sort first, so only the first sorted element needs checking.
    """
    return f"IF(get(sort_array({array_expr}), 0) IS NULL, NULL, {array_expr})"


def _parse_as_of(label: str, year: str) -> str:
    months = f"array({', '.join(map(text, MONTHS))})"
    month = f"int(array_position({months}, lower(regexp_extract({label}, {_DAY_LABEL}, 1))))"
    day = f"try_cast(regexp_extract({label}, {_DAY_LABEL}, 2) AS INT)"
    time = ", ".join(map(str, AS_OF_TIME))
    return f"try_make_timestamp_ntz(int(IF({year} <= 9999, {year}, NULL)), {month}, {day}, {time})"
