import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from leafline import Feed, FeedSettings
from leafline.books import BOOK_SCHEMA
from leafline.cli import main, get_plans_by_name
from leafline.settings import MissingSettingsError
from tests.support.feeds import at, make_book_xml, make_df, make_topic_log
from tests.support.tables import assert_same_rows, collect_rows

ROOT = Path(__file__).parents[1]
FOLDERS = [
    "topic_folder",
    "raw_zone",
    "processed_zone",
    "quarantine",
    "replay_outcomes",
    "rejects",
    "checkpoints",
]


def write_settings(folder, **overrides):
    settings = {
        "topic": "books",
        "root": "book",
        "schema": BOOK_SCHEMA,
        **{name: folder / name for name in FOLDERS},
        **overrides,
    }
    (folder / "feed.toml").write_text(
        "".join(f'{name} = "{value}"\n' for name, value in settings.items() if value)
    )
    return str(folder / "feed.toml")


def write_table(df, path):
    df.write.parquet(str(path))
    return str(path)


def processed(spark, folder):
    return collect_rows(
        spark.read.parquet(str(folder / "processed_zone")).select(
            "title", "author_lname"
        )
    )


def test_jobs_use_configured_separator(spark, tmp_path, capsys):
    settings_path = write_settings(tmp_path, sep=".")
    documents = [
        make_book_xml("A", author="<lname>L</lname>"),
        make_book_xml("A ", **{"author.lname": "L"}),
        make_book_xml("Q & A", author_lname="N"),
    ]
    main(
        [
            "load",
            settings_path,
            write_table(
                make_df(spark, zip(documents), "xml_content string"),
                tmp_path / "documents",
            ),
        ]
    )
    for command in (
        ["replay", "--drain"],
        ["backfill"],
        ["deduplicate"],
        ["retention", "9999-01-01"],
    ):
        main([command[0], settings_path, *command[1:]])
    processed_df = spark.read.parquet(str(tmp_path / "processed_zone")).select(
        "title", "`author.lname`"
    )
    assert_same_rows(collect_rows(processed_df), [("A", "L"), ("Q & A", None)])
    assert "held" in capsys.readouterr().out


def test_session_monitor_includes_open_sessions(spark, tmp_path):
    feed = Feed(
        spark,
        FeedSettings.load(write_settings(tmp_path, monitors=tmp_path / "monitors")),
    )
    make_topic_log(spark, [(make_book_xml("a"), at("10:00"))]).write.parquet(
        str(tmp_path / "topic_folder")
    )
    feed.monitor("sessions", drain=True).awaitTermination()
    assert collect_rows(feed.monitored("sessions").select("msg_key", "messages")) == [
        ("sender", 1)
    ]


def test_all_jobs_share_the_same_zones(spark, tmp_path):
    settings_path = write_settings(tmp_path)
    books_df = make_df(
        spark,
        [(1, " A", {"lname": "L"}), (2, "A ", {"lname": "L"})],
        f"id int, {BOOK_SCHEMA}",
    )
    main(["load", settings_path, write_table(books_df, tmp_path / "rows")])
    assert processed(spark, tmp_path) == [("A", "L")] * 2

    documents_path = write_table(
        make_df(
            spark,
            zip([make_book_xml("B"), make_book_xml("Q & A")]),
            "xml_content string",
        ),
        tmp_path / "documents",
    )
    main(["publish", settings_path, documents_path, "--stream", "--drain"])
    for command in (
        ["ingest", "--drain"],
        ["replay", "--drain"],
        ["backfill"],
        ["deduplicate"],
        ["compact"],
    ):
        main([*command, settings_path])
    main(
        [
            "rebuild",
            settings_path,
            write_table(
                make_topic_log(spark, [(make_book_xml("Old"), at("10:00"))]),
                tmp_path / "archive",
            ),
        ]
    )
    main(["promote", settings_path, "--date", "2024-01-01"])
    assert_same_rows(
        processed(spark, tmp_path),
        [("A", "L"), ("B", None), ("Q & A", None), ("Old", None)],
    )


@pytest.mark.parametrize(
    "discover, columns", [(False, ["fields"]), (True, ["_other", "isbn", "title"])]
)
def test_ingests_feed_without_declared_schema(spark, tmp_path, discover, columns):
    feed = Feed(
        spark,
        replace(
            FeedSettings.load(write_settings(tmp_path, schema=None)),
            discover_columns=discover,
        ),
    )
    feed.publish(make_df(spark, [("a", "1"), ("b", None)], "title string, isbn string"))
    feed.ingest(drain=True).awaitTermination()
    feed.backfill()
    processed_df = feed.processed.read()
    assert (
        processed_df.columns == [*columns, "processing_time", "hour", "date_partition"]
        and processed_df.count() == 2
    )


def test_monitor_runs_on_live_topic(spark, tmp_path, capsys):
    settings_path = write_settings(tmp_path, monitors=tmp_path / "monitors")
    documents_df = make_df(
        spark, zip([make_book_xml("a", binding="cloth")]), "xml_content string"
    )
    main(["publish", settings_path, write_table(documents_df, tmp_path / "documents")])
    main(["monitor", settings_path, "paths", "--drain"])
    main(["show", settings_path, "paths"])
    assert "binding" in capsys.readouterr().out


def test_errors_propagate_to_caller(spark, tmp_path):
    with pytest.raises(
        MissingSettingsError, match="bootstrap_servers or topic_folder, topic"
    ):
        main(["ingest", write_settings(tmp_path, topic=None, topic_folder=None)])
    with pytest.raises(MissingSettingsError, match="checkpoints"):
        main(["ingest", write_settings(tmp_path, checkpoints=None)])
    strict_settings_path = write_settings(tmp_path, quarantine=None)
    with pytest.raises(FileNotFoundError):
        main(["promote", strict_settings_path])
    main(
        [
            "publish",
            strict_settings_path,
            write_table(
                make_df(spark, [("<book>",)], "xml_content string"),
                tmp_path / "documents",
            ),
        ]
    )
    with pytest.raises(StreamingQueryException, match="Bad message at partition"):
        main(["ingest", strict_settings_path, "--drain"])


def test_unknown_setting_exits_nonzero(tmp_path):
    command = [
        sys.executable,
        "-m",
        "leafline",
        "promote",
        write_settings(tmp_path, raw_zome="x"),
    ]
    result = subprocess.run(
        command, cwd=ROOT, capture_output=True, text=True, timeout=120
    )
    assert result.returncode != 0 and "raw_zome" in result.stderr


def test_loads_example_settings(spark):
    feed = Feed(spark, FeedSettings.load(ROOT / "examples" / "books.toml"))
    assert (
        feed.topic.source_options(feed.settings.starting_offsets)["subscribe"]
        == "books"
    )


def test_plans_can_be_listed_and_run(spark, tmp_path, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_plans_by_name()
    )
    documents_df = make_df(
        spark, [(1, "<r><a><b>x</b></a></r>")], "message_id bigint, xml_content string"
    )
    write_table(documents_df, tmp_path / "xml_messages.parquet")
    main(
        [
            "plan",
            "xml_flatten_paths",
            str(tmp_path),
            "sep='/'",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")).dropna()) == [
        (1, "a/b", "x")
    ]
