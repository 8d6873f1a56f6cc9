import csv
import io
import random

import pytest

from tallyhouse.ingest import jobs
from tallyhouse.ingest.sheets import BAD_CELLS
from tallyhouse.operators.sets import literal_rows
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.sources.csv_records import parse_csv_records
from tallyhouse.supply import jobs as supply_jobs
from tests.support import day, rows, make_sheet, values


def test_load_summary_accounts_for_every_row(site):
    site.land(
        make_sheet(
            "fx_rates",
            ["2026-01-01", "1.1", "1.2"],
            ["2026-02-30", "1", "1"],
            [" ", None],
            ["", "#N/A"],
        ),
        make_sheet("fx_rates", [" 2026-01-01", "1,3"], file_no=2),
        make_sheet("cloud_skus", ["abc", "1"], ["ABC", "3"]),
        make_sheet("manual_nrr", ["2026"], ["2026"]),
        make_sheet("teams"),
        [
            (
                "sheet_rows",
                {
                    "sheet": "fx_rates",
                    "file_no": 9,
                    "line_no": 2,
                    "cells": ["in the wrong table"],
                },
            )
        ],
    )
    assert rows(site.run(jobs.sheet_table_load)) == [
        ("cloud_skus", 2, 1, 0, 1, 0),
        ("fx_rates", 4, 1, 2, 1, 3),
        ("manual_nrr", 2, 2, 0, 0, 0),
    ]
    rates = site.store.read("sheet_fx_rates")
    assert rows(rates, "rate_date eur_to_usd chf_to_usd") == [
        (day("2026-01-01"), None, None)
    ]
    assert rows(site.store.read(BAD_CELLS), "file_no line_no column_name found") == [
        (1, 3, "rate_date", "2026-02-30"),
        (1, 5, "eur_to_usd", "#N/A"),
        (2, 2, "eur_to_usd", "1,3"),
    ]


def test_models_read_tables_loaded_from_csv_exports(site, tmp_path):
    sheet_dir = tmp_path / "exports" / "sheet=planning" / "file_no=1"
    sheet_dir.mkdir(parents=True)
    with open(sheet_dir / "planning.csv", "w", newline="", encoding="utf-8") as file:
        header = [["Planning", "do not edit"], *[["", ""]] * 4, ["code", "name"]]
        csv.writer(file).writerows(
            [
                *header,
                ["P1", 'a "long",\nname', "", " y", "2"],
                ["P2", "", "", "Y", "1,200"],
            ]
        )
    site.run(jobs.sheet_table_load, export_dir=str(tmp_path / "exports"))
    assert rows(
        site.run(supply_jobs.planning_sheet_clean),
        "product_code product_name is_buy_sku take_rate",
    ) == [
        ("P1", 'a "long",\nname', True, 2.0),
        ("P2", None, False, None),
    ]
    assert rows(site.store.read(BAD_CELLS), "sheet line_no found") == [
        ("planning", 8, "1,200")
    ]


@pytest.mark.parametrize("lines_per_chunk", [1, 7, 1000])
def test_chunked_parsing_matches_sequential_csv_reader(spark, lines_per_chunk):
    rng = random.Random(4)
    files = [
        "".join(rng.choices(['"', '""', ",", ',"', "\n", "\n", "a", "é"], k=300)) + "z"
        for _ in range(6)
    ]
    lines = [
        (file_no, line_no, line)
        for file_no, text in enumerate(files)
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    expected = [
        (file_no, record_no, cells or [""])
        for file_no, text in enumerate(files)
        for record_no, cells in enumerate(csv.reader(io.StringIO(text)), 1)
    ]
    lines_df = literal_rows(spark, lines, "file int, line_no long, line_text string")
    assert rows(parse_csv_records(lines_df, ["file"], lines_per_chunk)) == expected


def test_blank_header_lines_and_wide_rows_do_not_affect_row_counts(site, tmp_path):
    sheet_dir = tmp_path / "exports" / "sheet=planning" / "file_no=1"
    sheet_dir.mkdir(parents=True)
    (sheet_dir / "planning.csv").write_text(
        "Planning\n\nnotes\n\n,\ncode\nP1\nP2\n\nP2\n" + "," * 700 + "far\n"
    )
    assert rows(
        site.run(jobs.sheet_table_load, export_dir=str(tmp_path / "exports"))
    ) == [("planning", 4, 2, 1, 1, 0)]
    assert values(site.store.read("sheet_planning"), "line_no") == [7, 10]
    assert rows(site.run(quality_jobs.check_unique_keys)) == [
        ("planning_code", "P2", 2)
    ]


def test_empty_export_truncates_table_but_missing_export_does_not(site, tmp_path):
    site.land(
        make_sheet("teams", ["Ada", "IT"]), make_sheet("deal_stages", ["won", "Won"])
    ).run(jobs.sheet_table_load)
    sheet_dir = tmp_path / "exports" / "sheet=teams" / "file_no=1"
    sheet_dir.mkdir(parents=True)
    (sheet_dir / "teams.csv").write_text("cardholder,team\n")
    site.run(jobs.sheet_table_load, export_dir=str(tmp_path / "exports"))
    assert [
        site.store.read(name).count() for name in ("sheet_teams", "sheet_deal_stages")
    ] == [0, 1]


def test_quadrant_thresholds_are_inclusive(site):
    lines = [
        ["A", "66729.06", "7"],
        ["B", "70000", "6.9"],
        ["C", "66729.05", "7"],
        ["D", "0", "1"],
    ]
    site.land(make_sheet("spend", *lines, ["E", "1", "1"], ["E", "#DIV/0!", "1"]))
    assert rows(site.run(supply_jobs.sourcing_quadrants), "product_code quadrant") == [
        ("A", "Strategic Alliance"),
        ("B", "Leverage Opportunity"),
        ("C", "Bottleneck"),
        ("D", "Just Buy It"),
    ]
