"""Exported text files read back from a folder, and the frequent-payee job."""

from collections import Counter

from ledgerflow.plans import ledger_jobs
from ledgerflow.sources import text


def test_lines_of_files_read_in_blocks_keep_their_numbers(spark, tmp_path):
    folder = tmp_path / "csv" / "outputs"
    folder.mkdir(parents=True)
    written = {}
    for part, n in (("part-0", 700), ("part-1", 3), ("part-2", 0)):
        # Made-up outputs; every hundredth line lacks its value.
        rows = [f"{i:064x},{i},{'' if i % 100 == 99 else i * 5},addr{i % 7}" for i in range(n)]
        (folder / part).write_text("".join(r + "\n" for r in rows))
        written |= {(part, i + 1): r for i, r in enumerate(rows)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = text.read_text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        found = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
        good, bad = text.read_kind(lines, text.OUTPUTS)
        assert found == written
        assert good.count() == 696
        assert sorted(r.line_no for r in bad.collect()) == [100, 200, 300, 400, 500, 600, 700]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_frequent_payees_keep_the_published_bounds(spark, tmp_path):
    # Made-up payees: shares around one in a hundred, many rare ones, and outputs without an address.
    counts = {"well-above": 900, "at-the-share": 200, "far-below": 170} | {f"rare{i}": 3 for i in range(5910)}
    rows = [(a,) for a, n in counts.items() for _ in range(n)]
    rows += [(None,)] * (20_000 - len(rows))
    spark.createDataFrame(rows, "output_address string").write.parquet(str(tmp_path / "ledger_outputs.parquet"))
    found = {r.address: r.outputs for r in ledger_jobs.approx_heavy_payees_job(spark, str(tmp_path)).collect()}
    assert set(found) == {"well-above", "at-the-share"}
    true = Counter(a for a, in rows)
    assert all(abs(n - true[a]) <= 20 for a, n in found.items())
