"""Text cleaning expressions: normalising, boolean flags, numbers held as text,
and value lookups. All are JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anything else (NaN, inf, n/a, '') is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITESPACE = " \t\n\u000b\f\r"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """Cast to text, strip white space at both ends and lower-case."""
    return F.lower(strip_spaces(c))


def parse_boolean(c: Column | str, true_values: Iterable[str] = ("yes", "true"),
                  false_values: Iterable[str] = ("no", "false")) -> Column:
    """Map yes/no and true/false (any case, padded) to a boolean; anything else is NULL."""
    n = normalize_text(c)
    return (F.when(n.isin(list(true_values)), F.lit(True))
            .when(n.isin(list(false_values)), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_double(c: Column | str) -> Column:
    """A number held as text becomes DOUBLE when the trimmed text is a finite decimal
    number; NaN, infinities, empty text and labels such as n/a become NULL."""
    t = strip_spaces(c)
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def coerce_numeric(df, cols: Iterable[str]):
    """Convert many text columns to DOUBLE with the rules of ``parse_double``.

    The work is split into three narrow projections (trim, validate and cast,
    reject overflow) so each text is trimmed once and the generated code for a
    wide table stays small enough to compile."""
    cols = list(cols)
    trimmed = df.withColumns({c: strip_spaces(c) for c in cols})
    cast = trimmed.withColumns({c: F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast("double")) for c in cols})
    return cast.withColumns({c: F.when(F.abs(F.col(c)) != F.lit(float("inf")), F.col(c)) for c in cols})


def parse_iso_date(c: Column | str) -> Column:
    """Parse only ``yyyy-MM-dd`` text naming a real calendar date; else NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def map_values(c: Column | str, mapping: Mapping, value_type: str) -> Column:
    """Look a value up in a fixed mapping; unmatched values give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast(value_type)
