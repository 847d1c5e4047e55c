"""The three-step ledger job, staged (stored between steps) or fused (one job).

Staged run, over an output folder:

1. decode  -- block files to ``transactions``, ``outputs``, ``inputs_mapping``
2. resolve -- stored ``inputs_mapping`` + ``outputs`` to ``inputs``
3. flows   -- stored ``outputs`` + ``inputs`` to ``addrs``

Each step writes its tables into a fresh attempt folder and then records a
small completion marker naming that folder.  A step is complete exactly when
its marker exists, so a restart with the same arguments reuses completed steps,
reruns an interrupted step into a new attempt folder (the partial attempt is
never read again), and continues.  Nothing is renamed or overwritten, which
keeps the protocol safe on object stores.  Any step can run alone from the
marker of the step before; a failing step raises and stops the later ones.

The fused run builds the same five tables lazily from one decode, persisting
only the decoded transactions, and registers them as temporary views.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ledger as L
from ledgerflow.sources import blocks as B

STEPS = ("decode", "resolve", "flows")
STEP_TABLES = {
    "decode": ("transactions", "outputs", "inputs_mapping"),
    "resolve": ("inputs",),
    "flows": ("addrs",),
}


class StepMissing(RuntimeError):
    """A step was asked to run before the step it reads from completed."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _marker(out_dir: str, step: str) -> str:
    return f"{out_dir.rstrip('/')}/_{step}.done"


def completed_attempt(spark: SparkSession, out_dir: str, step: str) -> str | None:
    """The attempt folder of a completed step, or None if the step is not complete."""
    fs, p = _fs(spark, _marker(out_dir, step))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _mark_done(spark: SparkSession, out_dir: str, step: str, attempt: str) -> None:
    fs, p = _fs(spark, _marker(out_dir, step))
    out = fs.create(p, False)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()


def step_table(spark: SparkSession, out_dir: str, step: str, name: str, fmt: str = "parquet") -> DataFrame:
    attempt = completed_attempt(spark, out_dir, step)
    if attempt is None:
        raise StepMissing(f"step '{step}' has not completed in {out_dir}")
    return spark.read.format(fmt).load(f"{attempt}/{name}")


def _new_attempt(out_dir: str, step: str) -> str:
    return f"{out_dir.rstrip('/')}/{step}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str, fmt: str) -> None:
    df.write.mode("errorifexists").format(fmt).save(path)


def run_decode(spark: SparkSession, files: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """Step 1: decode every file once, persist, write the three tables."""
    attempt = _new_attempt(out_dir, "decode")
    decoded = B.decode_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(L.transaction_summary(decoded), f"{attempt}/transactions", fmt)
        _write(L.tx_outputs(decoded), f"{attempt}/outputs", fmt)
        _write(L.input_refs(decoded), f"{attempt}/inputs_mapping", fmt)
    finally:
        decoded.unpersist()
    _mark_done(spark, out_dir, "decode", attempt)
    return attempt


def run_resolve(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> str:
    """Step 2: resolve stored input references against stored outputs."""
    refs = step_table(spark, out_dir, "decode", "inputs_mapping", fmt)
    outs = step_table(spark, out_dir, "decode", "outputs", fmt)
    attempt = _new_attempt(out_dir, "resolve")
    _write(L.resolve_inputs(refs, outs), f"{attempt}/inputs", fmt)
    _mark_done(spark, out_dir, "resolve", attempt)
    return attempt


def run_flows(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> str:
    """Step 3: split stored outputs over stored resolved inputs."""
    outs = step_table(spark, out_dir, "decode", "outputs", fmt)
    inputs = step_table(spark, out_dir, "resolve", "inputs", fmt)
    attempt = _new_attempt(out_dir, "flows")
    _write(L.address_flows(inputs, outs), f"{attempt}/addrs", fmt)
    _mark_done(spark, out_dir, "flows", attempt)
    return attempt


def run_staged(spark: SparkSession, files: DataFrame, out_dir: str,
               steps: tuple[str, ...] = STEPS, fmt: str = "parquet") -> DataFrame | None:
    """Run (or resume) the staged job; returns the stored flows table once the
    flows step has completed (None when only earlier steps were asked for).

    Completed steps are skipped; the first failing step raises, so later steps
    never run on missing or partial input.
    """
    for step in STEPS:
        if step not in steps or completed_attempt(spark, out_dir, step) is not None:
            continue
        if step == "decode":
            run_decode(spark, files, out_dir, fmt)
        elif step == "resolve":
            run_resolve(spark, out_dir, fmt)
        else:
            run_flows(spark, out_dir, fmt)
    if completed_attempt(spark, out_dir, "flows") is None:
        return None
    return step_table(spark, out_dir, "flows", "addrs", fmt)


def run_staged_paths(spark: SparkSession, paths: list[str], out_dir: str,
                     steps: tuple[str, ...] = STEPS, fmt: str = "parquet") -> DataFrame:
    """Entry point over a list of block file paths (or folders / globs)."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return run_staged(spark, files, out_dir, steps, fmt)


def fused_ledger(spark: SparkSession, files: DataFrame, view_prefix: str = "") -> dict[str, DataFrame]:
    """The five ledger tables from one decode, with no intermediate files.

    ``decoded`` is persisted (memory, spilling to disk; recomputed from the
    files if an executor is lost) and every table derives from it lazily.  The
    tables are registered as temporary views ``<prefix>transactions`` etc.
    """
    decoded = B.decode_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = L.tx_outputs(decoded).persist(StorageLevel.MEMORY_AND_DISK)
    refs = L.input_refs(decoded)
    inputs = L.resolve_inputs(refs, outputs)
    tables = {
        "transactions": L.transaction_summary(decoded),
        "outputs": outputs,
        "inputs_mapping": refs,
        "inputs": inputs,
        "addrs": L.address_flows(inputs, outputs),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return tables
