import pytest

from tests.support import data_dir
from wattloom.cli import build_parser, main, subcommands


def test_every_subcommand_prints_help(capsys):
    parser = build_parser()
    for name in subcommands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_option_types_are_inferred_from_signature():
    arguments = [
        "series-export-csv",
        "--data-dir",
        "d",
        "--signal-ids",
        "1",
        "2",
        "--bucket-seconds",
        "60",
        "--end=",
    ]
    options = build_parser().parse_args(arguments)
    assert (options.signal_ids, options.bucket_seconds, options.end) == (
        ["1", "2"],
        60,
        None,
    )


def test_plan_runs_with_cli_options(spark, tmp_path):
    output_path = str(tmp_path / "peaks")
    main(
        [
            "flows-peak-days",
            "--data-dir",
            data_dir("sf0.001"),
            "--top",
            "3",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 6


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["threshold-outliers", "--threshold", "101"], "integer from 0 to 100"),
        (["stream", "--job", "other", "--store", "unused"], "invalid choice"),
    ],
)
def test_invalid_option_exits_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data-dir", data_dir("sf0.001")])
    assert complaint in capsys.readouterr().err
