"""Test that the CLI exposes every job and forwards its options."""

from inspect import signature

import pytest

from tests.support import (
    make_filing,
    with_record_ids,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.cli import build_parser, find_jobs, main


def test_help_lists_every_job_and_its_directory_options(capsys):
    parser = build_parser()
    for name, job in find_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        dir_options = [
            option for option in signature(job).parameters if option.endswith("_dir")
        ]
        assert dir_options and all(
            f"--{option.replace('_', '-')}" in help_text for option in dir_options
        )
        assert name in parser.format_help()


def test_scoring_requires_bundle_dir(capsys):
    with pytest.raises(SystemExit):
        main(["score_feature_rows", "--data-dir", "data"])
    assert "--bundle-dir" in capsys.readouterr().err


def test_result_is_printed_and_saved(spark, data_dir, output_dir, capsys):
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing(w, 2024, 1, len(w)) for w in ("b", "best")]),
    )
    main(
        [
            "top_wells",
            "--data-dir",
            data_dir,
            "--count",
            "1",
            "--save-to",
            f"{output_dir}/top",
        ]
    )
    assert "best" in capsys.readouterr().out
    assert collect_tuples(read_output_rows(spark, output_dir, "top"), "idpozo") == [
        ("best",)
    ]


def test_files_per_batch_is_forwarded_to_streaming_job(spark, data_dir, output_dir):
    for record_id in (1, 2):
        write_table(
            data_dir,
            "produccion",
            with_record_ids([make_filing("a", 2024, 1, 1.0)], first_id=record_id),
        )
    dir_args = ["--data-dir", data_dir, "--output-dir", output_dir]
    main(["stream_quality_monitor", *dir_args, "--files-per-batch", "1"])
    assert collect_tuples(
        read_output_rows(spark, output_dir, "tallies"), "cantidad_registros"
    ) == [(1,), (1,)]
    assert collect_tuples(
        read_output_rows(spark, output_dir, "audit"), "posibles_duplicados_pozo_mes"
    ) == [(1,)]
