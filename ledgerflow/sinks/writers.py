"""Writers: Parquet tables, the headerless CSV exchange format, merged text files.

Writes go through ``DataFrameWriter`` so each task commits atomically; a retried
task never appends duplicate lines (the per-row file appends of a naive export
would).  Exported text matches the exchange format: no header, no quoting,
integers in decimal, UTC times as ``YYYY-MM-DDTHH:MM:SS``, NULL as empty.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from ledgerflow.functions.timeutil import utc_text


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _field(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampType):
        c = utc_text(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One exchange-format line per row: fields joined by commas, NULL as empty."""
    columns = columns or df.columns
    return F.concat_ws(",", *[_field(df, c) for c in columns])


@F.arrow_udf(StringType())
def _two_decimals(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else "%.2f" % v for v in values.to_pylist()], pa.string())


def two_decimals(value: Column) -> Column:
    """Text of a double at exactly two decimals, from its exact binary value with
    exact halves to even (0.125 -> 0.12, 2.675 -> 2.67).  The JVM's decimal
    conversions round the shortest decimal form instead, so this one formatting
    step runs in an Arrow-batched Python UDF."""
    return _two_decimals(value)


def flow_lines(flows: DataFrame) -> DataFrame:
    """Flow rows as ``payer,payee,value,tx_hash`` lines, value at two decimals."""

    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return flows.select(F.concat_ws(
        ",", txt("payer_address"), txt("payee_address"),
        F.coalesce(two_decimals(F.col("value")), F.lit("")), txt("tx_hash")).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``line`` frame as plain text part files."""
    lines.select("line").write.mode(mode).text(path)


def _concat(spark, fs, names: list[str], dst) -> bool:
    """Metadata-only concatenation where the file system offers it (HDFS):
    the first part becomes the target and the others are appended as blocks.
    Returns False, changing nothing, where it is not supported."""
    jvm = spark._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(n) for n in names]
    try:
        if not fs.hasPathCapability(dst, "fs.capability.paths.concat"):
            return False
    except Exception:
        return False
    if not fs.rename(paths[0], dst):
        return False
    if len(paths) > 1:
        rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(paths) - 1)
        for i, q in enumerate(paths[1:]):
            rest[i] = q
        fs.concat(dst, rest)
    return True


def merge_text_parts(spark, parts_dir: str, target: str) -> None:
    """Concatenate the ordered part files of ``parts_dir`` into one file ``target``.

    Parts are written in parallel (range-partitioned when order matters); only
    this final concatenation is sequential.  On file systems that support it
    (HDFS) the concatenation is a metadata operation and no byte moves;
    elsewhere the bytes are streamed once into the target.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(parts_dir)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(conf)
    names = sorted(
        st.getPath().toString() for st in fs.listStatus(src)
        if st.getPath().getName().startswith("part-"))
    if names and _concat(spark, fs, names, dst):
        return
    out = fs.create(dst, False)
    try:
        for name in names:
            stream = fs.open(jvm.org.apache.hadoop.fs.Path(name))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
