import pytest

from tests.support import HEADER, collect_multiset, list_data_files, line, table
from tillroll.plans import refresh
from tillroll.plans.lake import Lake
from tillroll.plans.refresh import RefreshRunLog, refresh_from_export, refresh_lake
from tillroll.sources import scratch

STAGES = ("bronze", "silver", "product_catalog")


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake whose first run built ``STAGES`` from one invoice line for product OLD."""
    lake = Lake(spark, str(tmp_path))
    refresh_lake(lake, table(spark, [line(stock_code="OLD")]), "monday", STAGES)
    return lake


@pytest.fixture
def new_lines(spark):
    return table(spark, [line(stock_code="NEW")])


def get_last_run_ids(lake):
    return [RefreshRunLog(lake).last_entry(stage)["run"] for stage in STAGES]


def test_refresh_builds_all_outputs_and_is_idempotent(spark, small_export, tmp_path):
    for _ in range(2):
        assert set(
            collect_multiset(refresh_from_export(spark, small_export, str(tmp_path)))
        ) == {
            ("bronze", 12, 117.0),
            ("marker", 10, None),
            ("silver", 6, 52.0),
            ("customer_features", 4, 52.0),
            ("business_performance", 4, 52.0),
            ("product_catalog", 3, None),
            ("customer_segments", 4, 52.0),
        }
    reports = {path.name for path in (tmp_path / "reports").glob("*.txt")}
    assert reports == {"bronze_audit.txt", "silver_audit.txt", "gold_audit.txt"}


def test_restart_skips_completed_stages_and_rebuilds_stale_ones(lake, new_lines):
    refresh_lake(lake, new_lines, "tuesday", STAGES[:2])
    silver_files = list_data_files(lake.uri("silver"))
    refresh_lake(lake, new_lines, "tuesday", STAGES)
    assert get_last_run_ids(lake) == [2, 2, 3]
    assert list_data_files(lake.uri("silver")) == silver_files
    assert lake.read("product_catalog").first().stock_code == "NEW"


def test_partially_written_output_is_rebuilt_with_downstream_stages(lake, new_lines):
    list_data_files(lake.uri("silver")).pop().write_bytes(b"PAR1")
    refresh_lake(lake, new_lines, "monday", STAGES)
    assert get_last_run_ids(lake) == [1, 2, 2]


def test_truncated_run_log_entry_is_treated_as_incomplete(lake, new_lines, tmp_path):
    (entry_path,) = tmp_path.rglob("product_catalog.json")
    entry_path.write_text(entry_path.read_text()[:20])
    refresh_lake(lake, new_lines, "monday", STAGES)
    assert get_last_run_ids(lake) == [1, 1, 2]


def test_failed_stage_blocks_downstream_stages(lake, new_lines, monkeypatch):
    def fail(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made to fail"):
        patched.setattr(refresh, "build_silver", fail)
        refresh_lake(lake, new_lines, "tuesday", STAGES)
    assert get_last_run_ids(lake) == [2, 1, 1]
    refresh_lake(lake, new_lines, "tuesday", STAGES)
    assert get_last_run_ids(lake) == [2, 3, 3]


def test_unknown_stages_are_rejected(spark, new_lines, tmp_path):
    with pytest.raises(ValueError, match="platinum"):
        refresh_lake(Lake(spark, str(tmp_path)), new_lines, only=["platinum"])


def test_changed_export_is_reloaded_under_same_id(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lake = Lake(spark, str(tmp_path / "lake"))
    for name in ("a", None, "b"):
        if name:
            (tmp_path / "in" / f"{name}.csv").write_text(
                f"{HEADER}\n1,{name},MUG,1,,1,1,UK\n"
            )
        refresh_from_export(spark, str(tmp_path / "in"), lake.root, "monday")
        assert get_last_run_ids(lake) == [3 if name == "b" else 1] * 3
    assert collect_multiset(lake.read("product_catalog"), "stock_code") == {
        ("a",): 1,
        ("b",): 1,
    }


def test_refresh_by_header_preserves_unknown_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Price,Quantity,Channel,CustomerID,Invoice\n2.5,7,bulk,1,9\n"
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    refresh_from_export(spark, str(tmp_path / "a.csv"), lake.root, by_header=True)
    assert collect_multiset(lake.read("silver"), "quantity", "price", "Channel") == {
        (7, 2.5, "bulk"): 1
    }
    assert collect_multiset(lake.read("customer_features"), "monetary") == {(17.5,): 1}


def test_refresh_fails_before_writing_when_shared_folder_is_not_configured(
    lake, new_lines, monkeypatch
):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.nobody.made")
    monkeypatch.setattr(lake.spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(lake.spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        refresh_lake(lake, new_lines)
    assert collect_multiset(lake.read("bronze"), "stock_code") == {("OLD",): 1}
