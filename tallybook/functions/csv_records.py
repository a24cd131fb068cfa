"""Cutting the text of a CSV file into records, with array functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One cell: a quoted part (opening quote included), plain text, and what ends the cell.
CELL = r'(?:("[^"]*+(?:""[^"]*+)*+)(?:"|\z))?([^;\r\n]*+)(;|\r\n|\r|\n|\z)'


def with_records(files: DataFrame, content: str) -> DataFrame:
    """Puts ``_records``, an array of each record's cells, in place of the text in ``content``."""
    kept = [c for c in files.columns if c != content]
    groups = {name: F.regexp_extract_all(F.col(content), F.lit(CELL), F.lit(i)) for i, name in enumerate(("_quoted", "_plain", "_end"), 1)}
    # Each step stands behind a one-row generator, so that it is computed once per file.
    matched = files.select(*kept, F.inline(F.array(F.struct(*[g.alias(name) for name, g in groups.items()]))))
    unquoted = F.zip_with("_quoted", "_plain", lambda q, p: F.concat(F.replace(q.substr(F.lit(2), F.length(q)), F.lit('""'), F.lit('"')), p))
    last = F.filter(F.sequence(F.lit(0), F.size("_end") - 1), lambda i: F.get("_end", i) != ";")
    cut = matched.select(*kept, "_quoted", "_plain", F.inline(F.array(F.struct(unquoted.alias("_cells"), last.alias("_last")))))
    spans = F.transform("_last", lambda end, i: F.struct((F.coalesce(F.get("_last", i - 1), F.lit(-1)) + 1).alias("start"), end.alias("end")))
    filled = F.filter(spans, lambda s: (s["start"] < s["end"]) | (F.get("_quoted", s["end"]) != "") | (F.get("_plain", s["end"]) != ""))
    records = F.transform(filled, lambda s: F.slice("_cells", s["start"] + 1, s["end"] - s["start"] + 1))
    return cut.select(*kept, F.inline(F.array(F.struct(records.alias("_records")))))


def csv_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per data record of each file, in place of its ``content``.

    Adds ``header`` (the first record's cells), ``line_no`` (from 1) and
    ``cells``.  Cells are parted by ``;`` and records by LF, CR or CRLF.  A
    cell that starts with a quote runs to its closing quote, or to the end of
    the file, and may hold separators, line breaks and doubled quotes.
    Elsewhere quotes are text.  A leading byte-order mark and empty lines are
    skipped; a file without data records gives no rows.
    """
    kept = [c for c in files.columns if c != content]
    found = with_records(files.withColumn(content, F.regexp_replace(content, "^\ufeff", "")), content)
    # The header is taken off before lines are exploded: rows then carry it, not the whole file.
    parted = found.select(*kept, F.get("_records", F.lit(0)).alias("header"), F.slice("_records", F.lit(2), F.size("_records")).alias("_lines"))
    lines = parted.select(*kept, "header", F.posexplode("_lines").alias("_before", "cells"))
    return lines.select(*kept, "header", (F.col("_before") + 1).alias("line_no"), "cells")
