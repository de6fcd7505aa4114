"""Array operators: unnesting and turning records into formatted rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def unnest(df: DataFrame, array_col: str, name: str, position: str | None = None) -> DataFrame:
    """One row per element, keeping repeats; rows with an empty or NULL array
    produce nothing. ``position`` adds the 1-based element index."""
    rest = [c for c in df.columns if c != array_col]
    if position:
        return (df.select(*rest, F.posexplode(array_col).alias("_pos", name))
                  .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos"))
    return df.select(*rest, F.explode(array_col).alias(name))


def template_fields(template: str) -> list[str]:
    """Field names used by a ``{field}`` template, in order of first use."""
    seen: list[str] = []
    for m in _PLACEHOLDER.finditer(template):
        if m.group(1) not in seen:
            seen.append(m.group(1))
    return seen


def format_template(template: str, fields: dict[str, Column]) -> Column:
    """Fill a ``{field}`` template from columns. The result is NULL when any used
    field is NULL (concat propagates NULL); literal text is kept as written."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(fields[m.group(1)].cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def expand_records(df: DataFrame, records_col: str, record_schema: str, template: str,
                   extra: dict[str, Column] | None = None, name: str = "message") -> DataFrame:
    """Turn a JSON array of objects into one row per record with a formatted message."""
    parsed = df.withColumn("_rec", F.explode(F.from_json(F.col(records_col), f"array<struct<{record_schema}>>")))
    fields = {f: F.col(f"_rec.{f}") for f in template_fields(template) if not extra or f not in extra}
    fields.update(extra or {})
    return parsed.withColumn(name, format_template(template, fields)).drop("_rec")
