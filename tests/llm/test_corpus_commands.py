"""Tests for the corpus CLI. All texts and pages are synthetic."""

import shutil

import pytest

from airshed.llm.commands import COMMANDS, main
from airshed.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, PAGES_SCHEMA
from tests.building import write_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text


@pytest.fixture
def run(spark, tmp_path):
    write_table(
        tmp_path / "documents",
        DOCUMENTS_SCHEMA,
        [(1, generate_text(1, 60), "en", "web"), (2, "short", "en", "web")],
    )
    write_table(tmp_path / "labels", LABELS_SCHEMA, [])
    write_table(
        tmp_path / "weights", {"source": "string", "weight": "double"}, [("web", 1.0)]
    )
    write_table(
        tmp_path / "pages", PAGES_SCHEMA, [(1, "https://example.org/", "<p>one</p>")]
    )

    def run_command(command_line):
        main(
            [
                *command_line.replace("@", f"{tmp_path}/").split(),
                f"--save-to={tmp_path}/result",
            ]
        )
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.mark.parametrize(
    ("command", "figure", "expected"),
    [
        ("keep-good --labels=@labels", "sum(doc_id)", 1),
        ("overlap --others=@documents --fraction=1", "sum(contained)", 2),
        ("mix --weights=@weights --budget=2", "sum(size(split(text, ' ')))", 122),
        ("pack --end-id=0", "max(size(doc_ids))", 2),
        ("shard --maps=@maps --shards=2 --output=@shards", "count(DISTINCT shard)", 2),
        ("write-tokens --end-id=2 --output=@tokens", "sum(n_documents)", 2),
    ],
)
def test_command_runs_on_input_paths(run, command, figure, expected):
    assert_rows_equal(
        run(f"{command} --documents=@documents").selectExpr(figure), [(expected,)]
    )


def test_writes_archive_and_audits_replicas(run, tmp_path):
    assert (
        run("archive --pages=@pages --captured=2025-01-31T12:00:00 --output=@a").count()
        == 1
    )
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    assert run("audit --trusted=@a --replica=@b").isEmpty()
    assert_rows_equal(
        run("audit --trusted=@a --replica=@nowhere").select("page_id", "status"),
        [(1, "missing")],
    )


@pytest.mark.parametrize("command", ["", "query", *COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert "usage: airshed.llm" in capsys.readouterr().out
