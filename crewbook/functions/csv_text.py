"""Parse CSV files or records stored in a string column.

`from_csv` requires one schema for all rows and doesn't expose a line's field count, so it cannot
handle files that each have their own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# An opening quote only counts at the start of a field. An unclosed quote ends with the line.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',(?:"({_QUOTED_TEXT})"?)?([^,]*+)'
_STRICT_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_UNCLOSED_QUOTE_LINE = rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def split_lines(text: Column) -> Column:
    """Split file contents into lines, keeping empty ones and stripping line endings and the BOM."""
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes."""
    prefixed_line = F.concat(F.lit(","), line)
    parsed_fields = F.zip_with(
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD), 1),
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD), 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def count_fields(line: Column) -> Column:
    """Count the fields that `split_fields` would return, without extracting them."""
    match_count = F.regexp_count(F.concat(F.lit(","), line), F.lit(_FIELD))
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), match_count).otherwise(comma_count + 1)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the last field of `line` has an unclosed quote."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)


def is_well_quoted(record: Column) -> Column:
    """Return whether every field that starts with a quote ends at its closing quote."""
    return record.rlike(rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z")
