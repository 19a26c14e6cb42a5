"""Extract tables from browser-serialized HTML, where all tags are lowercase and closed."""

from __future__ import annotations

from html.entities import name2codepoint

from blotter.functions.sql import text

# Matches the rest of a tag after its name. Quoted attribute values may contain `>` and entire tags.
_ATTRIBUTES = r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+"""
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT = rf"(script|style)(?=[\s>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\z)"
_TABLE_NAME = "/?t(?:d|h|r|head|body|able|foot)"
_TABLE_TAG = rf"({_TABLE_NAME})(?=[\s>]){_ATTRIBUTES}>"
_OTHER_TAG = rf"[/!]?[a-zA-Z]{_ATTRIBUTES}>"
_MARKUP = f"(?s)<(?!{_TABLE_NAME}>)(?:{_COMMENT}|{_SCRIPT}|{_TABLE_TAG}|{_OTHER_TAG})"
_ENTITY = r"\A&(#?\w+);"
_CODE_POINTS = ",".join(
    f"{name}:{code}" for name, code in {**name2codepoint, "apos": 39}.items()
)


def tables(html: str) -> str:
    """Extract a page's tables, keeping only text and attribute-free section, row and cell tags.

    Comments, scripts and styles are stripped first, including any table markup inside them.
    """
    cleaned_html = f"replace(regexp_replace({html}, {text(_MARKUP)}, '<$2>'), '<>', '')"
    return split_on_start_tag(cleaned_html, "table")


def split_on_start_tag(markup: str, tag: str) -> str:
    """Split markup on an attribute-free start tag, dropping everything before the first match."""
    return f"filter(split({markup}, '<{tag}>'), (following, place) -> place > 0)"


def extract_cell_texts(table: str, section_tag: str, cell_tag: str) -> str:
    """Extract the decoded text of each `th` or `td` cell in a table's `section_tag` sections."""
    section_body = f"substring_index(rest, '</{section_tag}>', 1)"
    sections = (
        f"transform({split_on_start_tag(table, section_tag)}, rest -> {section_body})"
    )
    cells = f"regexp_extract_all(array_join({sections}, ''), '<{cell_tag}>([^<]*+)', 1)"
    return f"transform({cells}, cell -> {decode_entities('cell')})"


def decode_entities(value: str) -> str:
    """Decode named and numeric HTML entities in a single pass, leaving unknown ones unchanged."""
    entity_name = f"regexp_extract(piece, {text(_ENTITY)}, 1)"
    code_point = f"""try_cast(CASE
        WHEN piece RLIKE '^&#[xX][0-9a-fA-F]{{1,6}};' THEN conv(substr({entity_name}, 3), 16, 10)
        WHEN startswith(piece, '&#') THEN substr({entity_name}, 2)
        ELSE try_element_at(str_to_map('{_CODE_POINTS}'), {entity_name})
    END AS INT)"""
    decoded = """IF(code BETWEEN 1 AND 55295 OR code BETWEEN 57344 AND 1114111,
        concat(decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32'),
               substr(piece, instr(piece, ';') + 1)),
        piece)"""
    decoded_parts = f"""transform(split({value}, '(?=&)'),
        piece -> transform(array({code_point}), code -> {decoded})[0])"""
    return f"IF(contains({value}, '&'), array_join({decoded_parts}, ''), {value})"
