from tests.support import column
from txrisk.cli import main
from txrisk.jobs.export import AuditExport
from txrisk.sources.stores import Stores


def test_cli_processes_csv_end_to_end(spark, tmp_path, capsys):
    transfers = [("A", "B", 1), ("B", "A", 1), ("A", "M", 0)]
    lines = [
        f"1,TRANSFER,5,{src},9,4,{dst},0,5,{label},0" for src, dst, label in transfers
    ]
    (tmp_path / "csv").write_text("\n".join(lines))
    csv_path, topic_dir, work_dir, stores_dir, export_dir = (
        str(tmp_path / name) for name in ("csv", "topic", "work", "stores", "export")
    )
    for command in (
        ["publish", csv_path, topic_dir, work_dir, "--interval", "1"],
        ["monitor", topic_dir, f"{work_dir}-monitor", "--drain"],
        ["consume", topic_dir, stores_dir, "--test-mode", "--drain"],
        ["scan", stores_dir, "--cycle-hours", "0"],
        ["dashboard", stores_dir],
        ["compact", stores_dir, f"{stores_dir}-compact"],
        ["repair", f"{stores_dir}-compact", f"{stores_dir}-repaired"],
        ["export", f"{stores_dir}-repaired", export_dir],
    ):
        main(command, spark)
    stdout = capsys.readouterr().out
    assert "fraud | A -> B | $5.00" in stdout and "total_transactions" in stdout
    assert column(Stores(spark, stores_dir).scan_log.read(), "cycles_found") == [1]
    assert column(AuditExport(spark, export_dir).alerts.read(), "graph_pattern") == [
        "cycle",
        "cycle",
    ]
