"""Tests for ingesting bronze files using file notifications instead of directory listing."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from urllib.parse import quote_plus

from gaugelake.cli import main
from gaugelake.sources import bronze
from gaugelake.sources.replay import replay_deliveries
from gaugelake.streaming.silver import follow_notices
from tests.comparing import assert_same_rows
from tests.samples import frame
from tests.test_deliveries import HOUR, body, files
from tests.test_jobs import select_temperatures
from tests.test_lifecycle import INITIAL_ROWS, ADDITIONAL_ROWS

NOTIFICATION_COLUMNS = {"object_key": "string"}
OBJECT_KEY = f"bronze/{HOUR.folder}/a.csv"


def test_batch_hour_is_parsed_across_object_key_formats(lake):
    valid_keys = [
        OBJECT_KEY,
        quote_plus(OBJECT_KEY),
        quote_plus(OBJECT_KEY).lower(),
        f"s3://bucket/lake/{OBJECT_KEY}",
        f"{OBJECT_KEY} 100%",
    ]
    ignored_keys = [
        None,
        "",
        f"gold_summary/{HOUR.folder}/part.json",
        f"old-{OBJECT_KEY}",
        "bronze/dt=soon/hour=08/a.csv",
    ]
    notifications_df = frame(
        lake.spark, NOTIFICATION_COLUMNS, [(key,) for key in valid_keys + ignored_keys]
    )
    assert_same_rows(
        bronze.get_notified_hours(lake, notifications_df), [HOUR] * len(valid_keys)
    )


def test_notifications_sync_externally_created_updated_and_deleted_files(
    lake, tmp_path
):
    def notify_and_read(*keys: str | None):
        notifications_df = frame(
            lake.spark, NOTIFICATION_COLUMNS, [(key,) for key in keys]
        )
        replay_deliveries(
            lake.table("notices", NOTIFICATION_COLUMNS),
            [notifications_df],
            partial(follow_notices, lake),
        )
        return select_temperatures(lake.readings())

    notified_dir = Path(lake.bronze.path, HOUR.folder)
    unnotified_dir = Path(lake.bronze.path, "dt=2020-01-01/hour=00")
    for path, rows in {
        notified_dir / "a.csv": INITIAL_ROWS,
        notified_dir / "b.csv": ADDITIONAL_ROWS,
        unnotified_dir / "c.csv": INITIAL_ROWS,
    }.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body(rows))
    assert notify_and_read(None, "elsewhere.csv").isEmpty()
    assert_same_rows(
        notify_and_read(OBJECT_KEY, OBJECT_KEY), INITIAL_ROWS + ADDITIONAL_ROWS
    )

    (notified_dir / "a.csv").write_text(body(INITIAL_ROWS[:2]))
    (notified_dir / "b.csv").rename(tmp_path / "b.csv")
    assert_same_rows(notify_and_read(OBJECT_KEY), INITIAL_ROWS[:2])


def test_landing_log_is_streamed_without_checkpointing_upload_names(lake):
    for rows in (INITIAL_ROWS, ADDITIONAL_ROWS):
        bronze.land_files(lake, files(lake.spark, {"upload.csv": body(rows)}))
        main(["follow", lake.root, "--landed-only", "--no-device-folders"])
        assert_same_rows(select_temperatures(lake.readings()), rows)
    checkpoint_contents = [
        path.read_bytes()
        for path in Path(lake.root, "_checkpoints").rglob("*")
        if path.is_file()
    ]
    assert checkpoint_contents and not any(
        b"upload.csv" in content for content in checkpoint_contents
    )
