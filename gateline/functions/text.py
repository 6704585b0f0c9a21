"""Text functions. Whitespace always means Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    # Apply the much faster plain trim first to remove the long padding of fixed-width fields.
    return F.btrim(F.trim(text), F.lit(WHITESPACE_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return F.regexp_like(text, F.lit(rf"\A{WHITESPACE}*+\z"))


def is_null_or_blank(text: Column | str) -> Column:
    return F.coalesce(is_blank(text), F.lit(True))


def tokens(text: Column | str) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE}+"), 0)


def normalized(text: Column | str) -> Column:
    """Lowercase and trim the text and collapse whitespace to single spaces. Accents are kept."""
    return F.lower(F.array_join(tokens(text), " "))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, so that ``o'ba-LU2x`` becomes ``O'Ba-Lu2X``."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        segments, lambda x: F.when(x.rlike(r"\A\p{L}"), F.initcap(x)).otherwise(x)
    )
    return F.array_join(capitalized, "")


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    matched = F.regexp_extract(text, rf"\A{WHITESPACE}*+({pattern}){WHITESPACE}*+\z", 1)
    return F.nullif(matched, F.lit(""))


def fill_template(template: Column | str, placeholder: str, value: Column) -> Column:
    """Substitute ``value`` for ``$NAME`` and ``${NAME}``, and unescape ``$$`` to ``$``.

    Other placeholders are left unchanged. Uses split and join rather than regex replacement, so
    dollar signs and backslashes in the value are treated literally.
    """
    placeholder_regex = (
        rf"\$(?:\{{\Q{placeholder}\E\}}|\Q{placeholder}\E(?![A-Za-z0-9_]))"
    )
    rendered_parts = F.transform(
        F.split(template, r"\$\$"),
        lambda part: F.call_function(
            "array_join", F.split(part, placeholder_regex), value
        ),
    )
    return F.array_join(rendered_parts, "$")
