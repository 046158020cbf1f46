"""Text expressions: display names, case numbers and SAR amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Western digits, group and decimal separators, and their Arabic-Indic
# counterparts used by the ar-SA currency format.
LATIN_NUMERALS = "0123456789,."
ARABIC_NUMERALS = "٠١٢٣٤٥٦٧٨٩٬٫"
# No-break space followed by the riyal abbreviation.
SAR_SUFFIX = " ر.س."


def full_name(first: Column | str, last: Column | str) -> Column:
    """Display name: each part trimmed, joined by one space, NULL or empty
    parts skipped; empty text when both are missing."""
    parts = [F.nullif(F.trim(F.col(c) if isinstance(c, str) else c), F.lit(""))
             for c in (first, last)]
    return F.concat_ws(" ", *parts)


def joined_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last`` as stored, NULL if either part is NULL
    (the SQL string-concatenation form used by the ledger reports)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def case_number(case_id: Column | str) -> Column:
    """``CASE`` plus the id zero-padded to at least five digits."""
    case_id = F.col(case_id) if isinstance(case_id, str) else case_id
    return F.format_string("CASE%05d", case_id)


def sar_text(amount: Column | str) -> Column:
    """Amount as ar-SA riyal text: NULL as 0, half-up to two places,
    Arabic-Indic digits, '٬' thousands and '٫' decimal separators, a
    leading '-' when negative, then a no-break space and 'ر.س.'."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded = F.round(F.coalesce(amount, F.lit(0)), 2)
    digits = F.translate(F.format_number(F.abs(rounded), 2), LATIN_NUMERALS, ARABIC_NUMERALS)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, digits, F.lit(SAR_SUFFIX))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object in strict syntax; NULL text is not.

    The parser ignores what follows a complete value, so the text is parsed as
    the element of an array and as a field's value: text after the object would
    have to close both.
    """
    def parses(before: str, after: str) -> Column:
        return F.try_parse_json(F.concat(F.lit(before), text, F.lit(after)))

    element = F.schema_of_variant(F.try_variant_get(parses("[", "]"), "$[0]", "variant"))
    return F.coalesce(element.startswith("OBJECT")
                      & F.try_variant_get(parses("[", "]"), "$[1]", "variant").isNull()
                      & parses('{"x":', "}").isNotNull(), F.lit(False))


def compact_json(text: Column) -> Column:
    """JSON text without white space outside strings; keys and numbers stay as written."""
    return F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|\s+', "$1")
