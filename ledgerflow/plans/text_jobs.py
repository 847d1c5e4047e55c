"""Jobs over exported text: typed reads with quarantine, compaction, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L
from ledgerflow.session import cut_lineage, new_folder, table
from ledgerflow.sinks import writers as W
from ledgerflow.sources import text as T


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "export_lines")


def _read_and_quarantine(spark, tables_dir, kind: T.TextKind) -> DataFrame:
    """Typed rows of one kind; its invalid lines are stored beside them."""
    good, bad = T.read_kind(_lines(spark, tables_dir), kind)
    root = new_folder(spark, f"text-{kind.name}")
    bad.write.parquet(f"{root}/quarantine")
    good.write.parquet(f"{root}/{kind.name}")
    return spark.read.parquet(f"{root}/{kind.name}")


def read_outputs_text_job(spark, tables_dir):
    return _read_and_quarantine(spark, tables_dir, T.OUTPUTS)


def read_input_refs_text_job(spark, tables_dir):
    return _read_and_quarantine(spark, tables_dir, T.INPUTS_MAPPING)


def read_transactions_text_job(spark, tables_dir):
    return _read_and_quarantine(spark, tables_dir, T.TRANSACTIONS)


def read_resolved_inputs_text_job(spark, tables_dir):
    return _read_and_quarantine(spark, tables_dir, T.RESOLVED_INPUTS)


def quarantine_bad_lines_job(spark, tables_dir):
    """All invalid non-blank lines, stored as a table beside the clean tables."""
    lines = _lines(spark, tables_dir)
    root = new_folder(spark, "text-clean")
    for kind in T.KINDS:
        T.valid_rows(T.tag_lines(lines, kind), kind).write.parquet(f"{root}/{kind.name}")
    T.quarantine(lines).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def compacted_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of ``part-*`` files per folder, numbered in (path, line_no) order.

    The running number is computed without a global window: rows are
    range-partitioned by (folder, path, line_no), each partition's size is
    counted, and a row's number is the count of earlier rows of its folder in
    earlier partitions plus its position within its own partition.
    """
    name = F.element_at(F.split("path", "/"), -1)
    kept = lines.filter(name.startswith("part-") & ~T.is_blank(F.col("line"))).select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"), "path", "line_no", "line")
    ordered = kept.repartitionByRange("folder", "path", "line_no").sortWithinPartitions(
        "folder", "path", "line_no").withColumn("pid", F.spark_partition_id())
    pos = cut_lineage(ordered.withColumn(
        "pos", F.row_number().over(Window.partitionBy("pid", "folder").orderBy("path", "line_no"))))
    sizes = pos.groupBy("pid", "folder").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("folder").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0))).select(
        "pid", "folder", "before")
    return pos.join(F.broadcast(offsets), ["pid", "folder"]).select(
        "folder", (F.col("before") + F.col("pos")).cast("long").alias("merged_line_no"), "line")


def compact_part_files_job(spark, tables_dir):
    """Merge each folder's part files into one text file, blank lines dropped.

    The lines are written in order as parallel part files per folder, then
    concatenated into ``<folder>.txt`` beside them; the part files are removed
    only after the merged file is complete.
    """
    merged = compacted_lines(_lines(spark, tables_dir))
    root = new_folder(spark, "compact")
    stored = f"{root}/lines"
    merged.write.parquet(stored)
    result = spark.read.parquet(stored)
    folders = [r["folder"] for r in result.select("folder").distinct().collect()]
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for i, folder in enumerate(sorted(folders)):
        parts = f"{root}/parts-{i}"
        result.filter(F.col("folder") == folder).repartitionByRange("merged_line_no").sortWithinPartitions(
            "merged_line_no").select("line").write.text(parts)
        W.merge_text_parts(spark, parts, f"{root}/merged-{i}.txt")
        p = jvm.org.apache.hadoop.fs.Path(parts)
        p.getFileSystem(conf).delete(p, True)
    return result


def export_flows_text_job(spark, tables_dir):
    """The flows as one headerless text file, values at two decimals."""
    from ledgerflow.plans.ledger_jobs import _flows

    lines = W.flow_lines(_flows(spark, tables_dir))
    root = new_folder(spark, "flows-text")
    W.write_lines(lines, f"{root}/parts")
    W.merge_text_parts(spark, f"{root}/parts", f"{root}/addrs.csv")
    return spark.read.text(f"{root}/addrs.csv").select(F.col("value").alias("line"))


def write_table_text(df: DataFrame, path: str) -> None:
    """Headerless CSV text at ``path`` in place of what an earlier run wrote there."""
    W.write_lines(df.select(W.csv_line(df).alias("line")), path, mode="overwrite")


def resolve_from_text(lines: DataFrame, inputs_path: str, rejected_path: str) -> DataFrame:
    """Resolve exported input references against exported outputs and write the result as text.

    Lines that fail their format are written to ``rejected_path`` as a table of
    path, line number and line.  Both paths are replaced.  Returns the outputs.
    """
    outputs, bad_outputs = T.read_kind(lines, T.OUTPUTS)
    refs, bad_refs = T.read_kind(lines, T.INPUTS_MAPPING)
    bad_outputs.unionByName(bad_refs).write.mode("overwrite").parquet(rejected_path)
    write_table_text(L.resolve_inputs(refs, outputs).select(*L.RESOLVED_COLS), inputs_path)
    return outputs


def flows_from_text(outputs: DataFrame, inputs_path: str, flows_path: str) -> DataFrame:
    """Split flows from the resolved inputs stored as text at ``inputs_path``, and write them as text.

    The text has values at two decimals, the returned rows have them in full.
    """
    lines = T.read_text_lines(outputs.sparkSession, inputs_path)
    inputs, _ = T.read_kind(lines, T.anywhere(T.RESOLVED_INPUTS))
    flows = L.address_flows(inputs, outputs)
    W.write_lines(W.flow_lines(flows), flows_path, mode="overwrite")
    return flows


def staged_run_from_text_job(spark, tables_dir):
    """Resolve inputs and split flows from an exported ledger, without decoding a block again."""
    root = new_folder(spark, "from-text")
    outputs = resolve_from_text(_lines(spark, tables_dir), f"{root}/inputs", f"{root}/rejected")
    return flows_from_text(outputs, f"{root}/inputs", f"{root}/addrs")


def ledger_text_lines(transactions: DataFrame, outputs: DataFrame, refs: DataFrame) -> DataFrame:
    parts = [
        ("transactions", transactions.select(*L.TRANSACTION_COLS)),
        ("outputs", outputs.select(*L.OUTPUT_COLS)),
        ("inputs_mapping", refs.select(*L.INPUT_REF_COLS)),
    ]
    out = None
    for name, df in parts:
        x = df.select(F.lit(name).alias("table_name"), W.csv_line(df).alias("line"))
        out = x if out is None else out.unionByName(x)
    return out


def export_ledger_text_job(spark, tables_dir):
    """Export the three ledger tables as CSV text folders; refuses to overwrite."""
    t = table(spark, tables_dir, "ledger_transactions")
    o = table(spark, tables_dir, "ledger_outputs")
    r = table(spark, tables_dir, "input_refs")
    root = new_folder(spark, "csv")
    for name, df in (("transactions", t), ("outputs", o), ("inputs_mapping", r)):
        W.write_lines(df.select(W.csv_line(df).alias("line")), f"{root}/{name}", mode="errorifexists")
    return spark.read.text(f"{root}/transactions").select(
        F.lit("transactions").alias("table_name"), F.col("value").alias("line")).unionByName(
        spark.read.text(f"{root}/outputs").select(
            F.lit("outputs").alias("table_name"), F.col("value").alias("line"))).unionByName(
        spark.read.text(f"{root}/inputs_mapping").select(
            F.lit("inputs_mapping").alias("table_name"), F.col("value").alias("line")))
