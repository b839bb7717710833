"""The command line runs the stored-layer jobs end to end."""

import glob

from tickledger.__main__ import main


def test_reports_command_writes_facts_and_four_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "gold")
    main(["reports", "--tables", sf0001, "--out", out, "--single-file"])
    assert glob.glob(f"{out}/hourly_facts/month=*/*.parquet")
    for name in ("hourly_stock_data", "daily_stock_data", "monthly_stock_data", "quarterly_stock_data"):
        assert glob.glob(f"{out}/{name}/{name}.csv")


def test_facts_then_backfill_and_merge_commands(spark, sf0001, tmp_path):
    facts = str(tmp_path / "facts")
    main(["facts", "--tables", sf0001, "--out", facts])
    before = spark.read.parquet(facts).count()
    main(["backfill", "--tables", sf0001, "--facts", facts, "--month", "2024-06"])
    main(["merge", "--tables", sf0001, "--facts", facts, "--received-from", "2024-12-01 00:00:00"])
    assert spark.read.parquet(facts).count() == before
