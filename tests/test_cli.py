"""Tests for the command-line interface."""

import pytest

from landloom import cli
from tests.odd_rows import copy_tables


def options(*args: str) -> dict:
    parsed = vars(cli.build_parser().parse_args(args))
    return {name: value for name, value in parsed.items() if name != "master"}


def test_parses_arguments_into_typed_options():
    model_args = (
        "--base-models",
        "boosted",
        "extra_trees",
        "--folds",
        "5",
        "--no-passthrough",
    )
    settings_args = "--final-settings", '{"l2_penalty": 2}'
    parsed = options("evaluate-custom-stack", "in", "out", *model_args, *settings_args)
    assert parsed["base_models"] == ["boosted", "extra_trees"]
    assert parsed["final_settings"] == {"l2_penalty": 2}
    assert (parsed["folds"], parsed["passthrough"], parsed["settings"]) == (
        5,
        False,
        None,
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in [[], *([name] for name in cli.commands())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
    assert "nearest-bus-stop" in capsys.readouterr().out


def test_command_writes_result_and_state(spark, inputs, expected, output):
    cli.run(spark, **options("class-balance", inputs, output.path, "--csv"))
    classes = sorted(set(expected.plots().clase))
    assert (output / "results").read_table("class-balance").count() == len(classes)
    assert (
        spark.read.csv(output.path_of("results/class-balance.csv"), header=True).count()
        > 0
    )
    assert list(output.read_document("label_codes")) == classes


def test_pipeline_raises_without_labelled_plots(spark, test_data, tmp_path, output):
    inputs = copy_tables(test_data / "sf0.001", tmp_path, "plot_lines")
    with pytest.raises(ValueError, match="no labelled plot"):
        cli.run(spark, **options("plot-files-to-submission", inputs, output.path))
