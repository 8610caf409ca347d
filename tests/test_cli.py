import pytest

from tests.support import (
    make_feed_row,
    collect_multiset,
    line,
    get_sample_folder,
    write_parquet,
)
from tillroll.cli import COMMANDS, main
from tillroll.plans.lake import Lake
from tillroll.schema import FEED_SCHEMA


def run(command, **paths):
    main([arg.format(**paths) for arg in command.split()])


def test_runs_pipeline_stages_individually(spark, small_export, tmp_path):
    run(
        "ingest {export} {root}/bronze --infer-types",
        export=small_export,
        root=tmp_path,
    )
    run("clean {root}/bronze {root}/silver --as-landed", root=tmp_path)
    for command in [
        "gold {root}/silver {gold}",
        "train-segments {gold}/customer_features {root}/model.json --seed 7",
        "assign-segments {gold}/customer_features {root}/model.json {gold}/customer_segments",
        "export-facts {root}/silver {gold} {root}/facts",
        "audit-gold {gold} {root}/report.txt",
    ]:
        run(command + " --file-format orc", root=tmp_path, gold=tmp_path / "gold")
    assert "AOV <= 0 rows: 1" in (tmp_path / "report.txt").read_text()
    facts_df = spark.read.parquet(str(tmp_path / "facts"))
    segments = dict(facts_df.select("customer_id", "customer_segment").collect())
    assert segments == {3.0: "VIP", 2.0: "Loyal", 1.0: "Potential", 4.0: "At Risk"}

    write_parquet(
        tmp_path / "feed" / "1.parquet", [make_feed_row(1, "2024-03-01")], FEED_SCHEMA
    )
    enrich_command = (
        "follow-enrichment {root}/feed {root}/gold {root}/enriched {root}/state"
    )
    run(enrich_command + " --file-format orc", root=tmp_path)
    enriched_df = spark.read.parquet(str(tmp_path / "enriched"))
    assert collect_multiset(enriched_df, "product_name", "customer_segment") == {
        ("MUG, RED", "Potential"): 1
    }


def test_stream_continues_from_batch_merge(spark, tmp_path):
    write_parquet(tmp_path / "lines", [line()])
    feed = [
        make_feed_row(1, "2024-03-01"),
        make_feed_row(2, "2024-03-01", description="LARGE MUG"),
    ]
    write_parquet(tmp_path / "feed" / "1.parquet", feed, FEED_SCHEMA)
    run("merge {root}/lines {root}/lake", root=tmp_path)
    run("follow-feed {root}/feed {root}/lake {root}/state", root=tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    assert collect_multiset(lake.read("merged_silver"), "description") == {
        ("MUG",): 1,
        ("LARGE MUG",): 1,
    }
    assert collect_multiset(lake.read("merged_customers"), "frequency", "monetary") == {
        (2, 5.0): 1
    }
    assert collect_multiset(
        lake.read("merged_performance"), "order_count", "revenue"
    ) == {(1, 5.0): 1}
    assert collect_multiset(lake.read("merged_catalog")) == {("A1", "LARGE MUG"): 1}


def test_live_sales_and_audit_streams_consume_same_feed(spark, tmp_path):
    feed = [
        make_feed_row(1, "2024-01-07 09:05"),
        make_feed_row(2, "2024-03-01", quantity=9),
    ]
    write_parquet(tmp_path / "feed" / "1.parquet", feed, FEED_SCHEMA)
    run("follow-live-sales {root}/feed {root}/lake {root}/live-state", root=tmp_path)
    run(
        "follow-audit {root}/feed {root}/lake/gold/arrivals {root}/audit-state",
        root=tmp_path,
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    for name in ("hourly_sales", "sessions"):
        assert collect_multiset(lake.read(name), "line_count", "revenue") == {
            (1, 2.5): 1
        }
    assert collect_multiset(lake.read("late_lines"), "feed_id") == {(2,): 1}
    assert collect_multiset(lake.read("arrivals"), "row_count", "late_rows") == {
        (1, 0): 1,
        (1, 1): 1,
    }


def test_lists_queries_and_writes_query_results(spark, tmp_path, capsys):
    run("queries")
    assert "latest_sale: The time of the latest sale" in capsys.readouterr().out
    run(
        "query latest_sale {data} --output-uri {out}",
        data=get_sample_folder("sf0.001"),
        out=tmp_path,
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1
    with pytest.raises(SystemExit, match="2"):
        run("query no_such_query anywhere")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"tillroll {command}" in capsys.readouterr().out
