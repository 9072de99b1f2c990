"""End-to-end CLI tests, from synthetic readings to the reported alert status."""

from __future__ import annotations

import pytest

from gaugelake import Lake
from gaugelake.cli import main
from gaugelake.schemas import RAW_COLUMNS
from tests.samples import as_text, make_csv_text, raw, make_series

ROWS = [
    row
    for device in range(5)
    for row in make_series(f"dev-{device}", [20.0] * 39 + [80.0])
]


def test_processes_batch_through_all_stages(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    batch_path = str(tmp_path / "batch")
    raw(spark, "2024-03-01T00", ROWS).write.parquet(batch_path)
    steps = [
        ["land", root, batch_path],
        ["silver", root, "2024-03-01T00"],
        ["gold", root],
        ["dashboards", root],
    ]
    for command in [*steps, ["compact", root]]:
        main(command)
    lake = Lake(spark, root)
    assert (lake.readings().count(), lake.gold.read().count()) == (200, 5)

    main(["run", root, batch_path, "--database", "command_line"])
    main(["catalog", root, "--database", "command_line"])
    assert capsys.readouterr().out == "ALERT 5\n2024-02-29 23 5\n"
    main(["follow", root])
    main(["audit", root])
    assert lake.readings().count() == 200
    lake.gold.append(lake.gold.read().limit(1))
    with pytest.raises(SystemExit):
        main(["audit", root])
    assert capsys.readouterr().out.startswith(
        "gold 2024-02-29T23:00:00: 0 missing, 1 surplus\n"
    )


def test_runs_pipeline_on_csv_file_and_purges_devices(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    csv_path = tmp_path / "hour one.csv"
    csv_path.write_text(make_csv_text([*RAW_COLUMNS, "battery"], map(as_text, ROWS)))
    main(
        [
            "run",
            root,
            str(csv_path),
            "--batch-hour",
            "2024-03-01T00",
            "--database",
            "from_csv",
        ]
    )
    main(["columns", root])
    assert capsys.readouterr().out == "ALERT 5\nbattery 200\n"
    main(["purge", root, "dev-0", "dev-1"])
    assert Lake(spark, root).summary.read().first().anomaly_count == 3
