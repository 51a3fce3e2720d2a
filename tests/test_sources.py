import json
import os

import pytest

from playledger.operators.cost import build_cost_facts
from playledger.operators.exports import validate_exports
from playledger.operators.screening import filter_accepted
from playledger.operators.staging import stage_reports
from playledger.schemas import EVENT_LOG
from playledger.sources.inputs import Inputs, Source, read_export_files
from tests.builders import row_multiset, event, export, make_df, jan, report


def test_reads_reports_and_ads_from_json(spark, tmp_path):
    for i, record in enumerate([report(1, unknown="x"), report(2, spend=12)]):
        (tmp_path / f"insights-{i}.json").write_text(json.dumps(record))
    (tmp_path / "ads.json").write_text(
        '{"ad_name": "ad", "attribution_setting": "1d_click"}\n' * 2
    )
    inputs = Inputs(
        str(tmp_path),
        {
            "ad_insights": [Source(f"{tmp_path}/insights-*.json", "json")],
            "ad_list": [Source(f"{tmp_path}/ads.json", "json")],
        },
    )
    staged_df = stage_reports(
        inputs.read(spark, "ad_insights"), inputs.read(spark, "ad_list")
    )
    assert row_multiset(staged_df, "spend", "reach", "install") == {
        ("10", "", "3"): 1,
        ("12", "", "3"): 1,
    }


def test_malformed_json_raises_instead_of_returning_nulls(spark, tmp_path):
    (tmp_path / "ads.json").write_text('{"ad_name": "cut off for the test')
    inputs = Inputs(str(tmp_path), {"ad_list": [Source(str(tmp_path), "json")]})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        inputs.read(spark, "ad_list").collect()


def test_reads_per_game_log_sources(spark, tmp_path):
    sources = [Source(f"{tmp_path}/{game}", game=game) for game in ("alpha", "beta")]
    for source in sources:
        make_df(spark, EVENT_LOG, [event("01 00:00", "a")]).select(
            "time", "data"
        ).write.parquet(source.path)
    log_df = Inputs(str(tmp_path), {"login_log": sources}).read(spark, "login_log")
    assert row_multiset(log_df, "game_name") == {("alpha",): 1, ("beta",): 1}


def test_each_export_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered_csv = (
        "﻿Reach,Notes,Mobile app installs,Reporting ends,Reporting starts,Ad name,Age,Gender,"
        "Impressions,Amount spent (USD),Reach\r\n"
        '7,x,,2024-01-02,2024-01-02,"Pets, ""hard""-Alpha-1 - iOS",N/A,male,9,2.5,8\r\n'
    )
    (tmp_path / "later.csv").write_bytes(reordered_csv.encode())
    (tmp_path / "sooner.csv").write_text(export(0, ("a - GP", "2024-01-01", "1"))[2])
    os.utime(tmp_path / "sooner.csv", (1_700_000_000, 1_700_000_000))

    exports_df = read_export_files(spark, str(tmp_path))
    ordered_file_names = [
        row.file_name for row in exports_df.sort("export_id").collect()
    ]
    assert ordered_file_names == ["sooner.csv", "later.csv"]
    assert set(
        row_multiset(build_cost_facts(filter_accepted(validate_exports(exports_df))))
    ) == {
        (jan(1), "a - GP", None, "gp", "18-24", "male", 100, 90, 0, 1, 1),
        (
            jan(2),
            'Pets, "hard"-Alpha-1 - iOS',
            "alpha",
            "ios",
            None,
            "male",
            9,
            7,
            0,
            None,
            2.5,
        ),
    }
