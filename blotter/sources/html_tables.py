"""Extract HTML table cells from a DataFrame of stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import html
from blotter.operators.layout import spread


def extract_table_cells(
    pages: DataFrame, id_column: str, html_column: str = "html"
) -> DataFrame:
    """Return one row per `th` or `td`, with zero-based table, row and cell indices.

    Nested tables are not supported.
    """
    section = "decode(left(part, 5), 'head>', 'thead', 'foot>', 'tfoot', 'tbody')"
    rows = f"""flatten(transform(split(markup, '<t(?=head>|body>|foot>)'),
        part -> transform({html.split_on_start_tag("part", "tr")},
            cells -> named_struct('section', {section}, 'cells', cells))))"""
    cells = "regexp_extract_all(row.cells, '<t[hd]>[^<]*+', 0)"
    return (
        spread(pages.select(id_column, html_column))
        .selectExpr(
            id_column, f"posexplode({html.tables(html_column)}) AS (table_no, markup)"
        )
        .selectExpr(id_column, "table_no", f"posexplode({rows}) AS (row_no, row)")
        .selectExpr("*", f"posexplode({cells}) AS (cell_no, cell)")
        .selectExpr(
            id_column,
            "table_no",
            "row_no",
            "cell_no",
            "row.section",
            "substr(cell, 2, 2) AS tag",
            f"{html.decode_entities('substr(cell, 5)')} AS cell_text",
        )
    )
