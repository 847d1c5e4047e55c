"""Readers for the headerless, unquoted CSV exchange format, with quarantine.

The input is a table of raw lines ``path, line_no, line`` (as a text scan with
file names gives it).  Each line is parsed once into a tagged row; valid rows
become typed ledger rows and every other non-blank line is set aside with its
path and line number, so that valid + quarantined + blank = all lines.
Validation is pure column expressions (regex, split, try_cast): no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import parse_utc_text

HASH_RE = r"^[0-9a-f]{64}$"
DIGITS_RE = r"^[0-9]+$"


@dataclass(frozen=True)
class TextKind:
    """One exported file kind: which paths it covers and its typed fields."""

    name: str
    path_test: str  # "contains:<s>" or "endswith:<s>"
    fields: tuple[tuple[str, str], ...]  # (column, kind) in file order

    def matches(self, path: Column) -> Column:
        how, s = self.path_test.split(":", 1)
        return path.contains(s) if how == "contains" else path.endswith(s)


TRANSACTIONS = TextKind("transactions", "contains:/csv/transactions/", (
    ("tx_hash", "hash"), ("tx_value", "long"), ("timestamp", "time"),
    ("num_inputs", "long"), ("num_outputs", "long")))
OUTPUTS = TextKind("outputs", "contains:/csv/outputs/", (
    ("tx_hash", "hash"), ("output_index", "long"), ("output_value", "long"),
    ("output_address", "text")))
INPUTS_MAPPING = TextKind("inputs_mapping", "contains:/csv/inputs_mapping/", (
    ("tx_hash", "hash"), ("input_index", "long"), ("prev_tx_hash", "hash"),
    ("output_index", "long"), ("timestamp", "time")))
RESOLVED_INPUTS = TextKind("inputs", "endswith:/csv/inputs.csv", (
    ("tx_hash", "hash"), ("input_index", "long"), ("input_value", "long"),
    ("input_address", "text")))

KINDS = (TRANSACTIONS, OUTPUTS, INPUTS_MAPPING, RESOLVED_INPUTS)


def _strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def anywhere(kind: TextKind) -> TextKind:
    """The same kind of lines for text that lies in a folder or file of any name."""
    return replace(kind, path_test="contains:")


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def _typed(field: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one trimmed field."""
    if kind == "hash":
        return field, field.rlike(HASH_RE)
    if kind == "long":
        v = field.try_cast("long")
        return v, field.rlike(DIGITS_RE) & v.isNotNull()
    if kind == "time":
        v = parse_utc_text(field)
        return v, v.isNotNull()
    return F.when(field != "", field), F.lit(True)


def tag_lines(lines: DataFrame, kind: TextKind) -> DataFrame:
    """Lines of one file kind with typed fields, ``blank`` and ``valid`` flags."""
    sel = lines.filter(kind.matches(F.col("path"))).select(
        "path", "line_no", "line", _strip_cr(F.col("line")).alias("body"))
    parts = F.split(F.col("body"), ",", -1)
    n = len(kind.fields)
    cols, oks = [], [F.size(parts) == n]
    for i, (name, k) in enumerate(kind.fields):
        v, ok = _typed(F.trim(parts.getItem(i)), k)
        cols.append(F.when(F.size(parts) == n, v).alias(name))
        oks.append(F.coalesce(ok, F.lit(False)))
    valid = oks[0]
    for ok in oks[1:]:
        valid = valid & ok
    return sel.select(
        "path", "line_no", "line", is_blank(F.col("body")).alias("blank"),
        F.when(F.size(parts) == n, valid).otherwise(F.lit(False)).alias("valid"), *cols)


def valid_rows(tagged: DataFrame, kind: TextKind) -> DataFrame:
    return tagged.filter(~F.col("blank") & F.col("valid")).select(*[f for f, _ in kind.fields])


def rejected_lines(tagged: DataFrame) -> DataFrame:
    return tagged.filter(~F.col("blank") & ~F.col("valid")).select("path", "line_no", "line")


def read_kind(lines: DataFrame, kind: TextKind) -> tuple[DataFrame, DataFrame]:
    """``(typed rows, quarantined lines)`` of one exported file kind."""
    tagged = tag_lines(lines, kind)
    return valid_rows(tagged, kind), rejected_lines(tagged)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every non-blank line, of any known kind, that fails its kind's schema."""
    out = None
    for kind in KINDS:
        bad = rejected_lines(tag_lines(lines, kind))
        out = bad if out is None else out.unionByName(bad)
    return out


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the text files under ``folder`` as ``path, line_no, line``; the first line is 1.

    Large files are read in blocks by many tasks.  A line's number is its place in
    its block plus the lines of the file's earlier blocks, so only one small row
    per block is ordered and joined, never the lines.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, ["path", "block"]).select(
        "path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
