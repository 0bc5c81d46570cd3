from kilocast.llm.__main__ import main
from kilocast.llm.jobs import source_mix_report
from tests.support import assert_rows_equal


def test_cli_runs_corpus_job_with_options(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "mix")
    main(["source_mix_report", odd_corpus, "--seed", "3", "--save", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path),
        source_mix_report(spark, odd_corpus, seed=3).toArrow(),
    )
