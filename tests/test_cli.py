import pytest

from tallywick.cli import main
from tallywick.plans.catalog import all_jobs
from tallywick.sources.stored import StoredTable


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_saves_result(spark, sample_tables, tmp_path):
    options = ["--report-date", "2020-01-01", "--output-dir", str(tmp_path)]
    main(["receivables_aging", sample_tables, *options, "--save", f"{tmp_path}/result"])
    age_bands_df = (
        spark.read.parquet(f"{tmp_path}/result").select("age_band").distinct()
    )
    assert sorted(age_bands_df.collect()) == [("credit",), ("not_due",)]
    assert StoredTable(spark, f"{tmp_path}/unmatched_payments").exists()
