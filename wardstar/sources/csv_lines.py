"""Parse delivered CSV files held as text lines (file name, line number, line).

Fields split at commas outside double quotes. A field may be quoted, with
spaces outside the quotes dropped; inside, commas are literal and a doubled
quote is one quote. All parsing is regular expressions and higher-order array
functions inside the JVM, so lines never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.session import stored

# One field: if it starts with a quote (spaces before it allowed), everything up to
# the closing quote, or the end of the line if there is none, and what follows up to
# the next comma; else any run of non-comma characters. The possessive quantifiers keep the matcher from recursing per character, so
# long quoted notes cannot overflow the stack.
# Every field is matched with the comma before it, so the line is prefixed
# with one comma (an empty first field then still yields a match).
_FIELD = r',( *"(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED = r'^ *"((?:[^"]++|"")*+)" *$'
_OPENS_QUOTE = r'^ *"'
_CLOSES_QUOTE = r'^ *"(?:[^"]++|"")*+"'
# Text that stands for a null in the raw load.
NULL_TOKENS = ("", "NULL", "null", "None")
BOM = "﻿"
FEED_FILE = r"^(patients|doctors|departments|appointments|lab_results|billing)_d[0-9]+_[0-9]+\.csv$"


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unterminated(fields: Column) -> Column:
    """True when a field opens a quote it never closes."""
    return F.exists(fields, lambda f: f.rlike(_OPENS_QUOTE) & ~f.rlike(_CLOSES_QUOTE))


def field_values(fields: Column) -> Column:
    """Array of structs (value, quoted): quotes removed, doubled quotes undone."""
    return F.transform(
        fields,
        lambda f: F.struct(
            F.when(f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')))
            .otherwise(f)
            .alias("value"),
            f.rlike(_QUOTED).alias("quoted"),
        ),
    )


def typed_value(v: Column) -> Column:
    """Positional scan rule: an unquoted empty field is null, other text kept."""
    return F.when(~v["quoted"] & (v["value"] == ""), F.lit(None).cast("string")).otherwise(v["value"])


def raw_value(v: Column) -> Column:
    """Raw-load rule: trimmed; empty, NULL, null and None are null."""
    t = F.trim(v["value"])
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def header_names(fields: Column) -> Column:
    """Header names: unquoted, trimmed, byte-order mark removed."""
    return F.transform(field_values(fields), lambda v: F.trim(F.replace(v["value"], F.lit(BOM), F.lit(""))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Records of feed-file lines joined to their file's header.

    Adds ``header`` (names), ``values`` (raw-load values), ``n_fields``,
    ``n_header`` and ``bad_quote``. Headers are one row per file; they
    are written once to shared storage, so Spark knows how small they are and
    need not shuffle the records.
    """
    heads = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hf"), header_names(raw_fields(F.col("line"))).alias("header")
    )
    heads = stored(heads, "headers")
    recs = lines.where(F.col("line_no") > 1).withColumn("_fields", raw_fields(F.col("line")))
    return (
        recs.join(heads, recs["file_name"] == heads["_hf"], "left")
        .drop("_hf")
        .withColumn("_vals", field_values(F.col("_fields")))
        .withColumn("n_fields", F.size("_fields"))
        .withColumn("n_header", F.size("header"))
        .withColumn("bad_quote", unterminated(F.col("_fields")))
    )


def by_header(header: Column, values: Column, column: str) -> Column:
    """The value under header name ``column``; null when absent or missing."""
    idx = F.array_position(header, F.lit(column)).cast("int")
    return F.when(idx > 0, F.try_element_at(values, idx))
