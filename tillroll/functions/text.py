"""String expressions for product names, file names and raw CSV lines."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers need no backtracking stack, so free-text fields of any length can be matched.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or all spaces. Tabs and non-breaking spaces are not blank."""
    return F.trim(text) == ""


def is_padded(text: Column) -> Column:
    """Check whether a string has a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def mask_digits(text: Column) -> Column:
    """Replace every digit with 9 so that values can be grouped by format."""
    return F.translate(text, digits, "9" * len(digits))


def normalise_product_name(description: Column) -> Column:
    """Uppercase the ASCII letters in a product name, collapse repeated spaces and trim it."""
    uppercased = F.translate(description, ascii_lowercase, ascii_uppercase)
    return F.trim(F.regexp_replace(uppercased, " {2,}", " "))


def decode_file_name(encoded_name: Column) -> Column:
    """Decode a URI-encoded file name reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def is_csv_line(line: Column, num_fields: int | None = None) -> Column:
    """Check whether a line is properly quoted CSV, with exactly ``num_fields`` fields if given.

    Spark's CSV parser silently repairs malformed quoting, so it can't be used for this check.
    """
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}\z")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. A misquoted field ends at the next comma."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
