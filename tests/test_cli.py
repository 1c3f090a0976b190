import logging

import pytest

from pricetide import cli
from pricetide.plans import analyses
from tests.support.rows import assert_same_rows
from tests.support.tables import (
    BASE_DATE,
    day,
    write_bucket_files,
    create_raw_prices_df,
    populate_store,
    raw_price_row,
    listed,
    make_price_row,
    get_total_fisher_index,
)


@pytest.fixture
def run(store):
    def run_command(command: str, *options: object) -> int:
        return cli.main([command, "--store", store.root, *map(str, options)])

    return run_command


def test_pipeline_end_to_end(spark, run, bucket, store, tmp_path, capsys, caplog):
    files = {
        "categories.csv": "category_id,category\n1,绿茶\n",
        "products.csv": "product_id,weight\n7,1\n",
        "daily_price/a.csv": f"product_id,category_id,price,change_date\n7,1,8,{BASE_DATE}",
        "daily_price/b.csv": f"change_date,product_id,category_id,price\n{day(1)},7,1,10",
    }
    write_bucket_files(bucket, files)
    with caplog.at_level(logging.INFO, "pricetide"):
        assert run("run", "--bucket", bucket.folder, "--snapshot-date", BASE_DATE) == 0
    assert "Table index_result has 12 rows on 2 dates" in caplog.text
    assert get_total_fisher_index(store) == {0: 1, 1: 1.25}

    assert run("list-categories") == 0
    assert "绿茶" in capsys.readouterr().out

    query = "SELECT count(*) AS n FROM product_price WHERE change_date = :day"
    output_path = str(tmp_path / "answer")
    assert (
        run(
            "sql",
            "--text",
            query,
            "--parameters",
            f"day={BASE_DATE}",
            "--output",
            output_path,
        )
        == 0
    )
    assert spark.read.parquet(output_path).first().n == 1

    assert run("export", "--folder", tmp_path, "--name", "indices") == 0
    assert list((tmp_path / "indices").glob("*.csv"))


def test_stream_processes_available_data_and_stops(spark, run, store, tmp_path):
    populate_store(store, [make_price_row(1, 10)], [listed(1)])
    create_raw_prices_df(spark, raw_price_row(1, 1, 30, on=1)).write.parquet(
        str(tmp_path / "feed")
    )
    assert (
        run(
            "stream-indices",
            "--deliveries",
            tmp_path / "feed",
            "--base-date",
            BASE_DATE,
        )
        == 0
    )
    assert get_total_fisher_index(store) == {1: 3}


def test_failed_step_returns_nonzero_exit_code(run, bucket, caplog):
    assert run("import", "--bucket", bucket.folder) == 1
    assert "has no category file" in caplog.text


def test_argument_parser_rejects_malformed_date(run):
    with pytest.raises(SystemExit):
        run("compute", "--base-date", "17/5/2025")


def test_analysis_uses_store_base_date_and_cli_options(spark, run, store, tmp_path):
    populate_store(
        store, [make_price_row(1, 10), make_price_row(1, 20, on=4)], [listed(1)]
    )
    args = [
        "--store",
        store.root,
        "--max-age-days",
        "1",
        "--output",
        str(tmp_path / "rows"),
    ]
    assert cli.main(["analyse", "carry-forward", *args]) == 0
    dates_df = spark.read.parquet(str(tmp_path / "rows")).select("date")
    assert_same_rows(dates_df, [(day(0),), (day(1),), (day(4),)])


@pytest.mark.parametrize("analysis", sorted(set(analyses.ANALYSES) - {"rebased"}))
def test_analysis_requires_only_store_option(analysis):
    options = cli.build_parser().parse_args(["analyse", analysis, "--store", "folder"])
    assert (options.job, options.analysis) == (analyses.run_analysis, analysis)


@pytest.mark.parametrize(
    "command", [[], ["analyse"], ["analyse", "bootstrap-error"], ["compute"]]
)
def test_help_is_printed(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: pricetide" in capsys.readouterr().out
