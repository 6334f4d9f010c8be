"""CSV lines and JSON payloads built as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a CSV field into double quotes.
_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(value: Column, quote_empty: bool) -> Column:
    """One CSV field: null -> empty; special characters -> quoted with doubled quotes.

    With ``quote_empty`` an empty text is written as ``""`` so that it stays
    distinct from a null.
    """
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    out = F.when(text.isNull(), F.lit(""))
    if quote_empty:
        out = out.when(text == F.lit(""), F.lit('""'))
    return out.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(columns, quote_empty: bool = True) -> Column:
    """Fields separated by commas, nothing trimmed."""
    return F.concat_ws(",", *[csv_field(c, quote_empty) for c in columns])


CSV_READ_OPTIONS = {
    # Doubled quotes inside a quoted field stand for one quote.
    "escape": '"',
    # Only an unquoted empty field is null; a quoted empty field is ''.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_csv_line(line: Column, ddl_schema: str) -> Column:
    """Struct of typed fields from one CSV line written by ``csv_line``."""
    return F.from_csv(line, ddl_schema, CSV_READ_OPTIONS)


def json_payload(fields: dict) -> Column:
    """JSON object text of named columns in order; nulls are written as null."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]),
                     {"ignoreNullFields": "false"})
