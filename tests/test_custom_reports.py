"""Tests for user-defined reports."""

import json
from pathlib import Path

import pandas as pd
import pytest

from churnforge import cli
from tests.support.files import read_csv_output

REPORT_DEFINITION = {
    "name": "big_spenders",
    "table": "customer_snapshot",
    "filter": "cashback_amount > 150 AND gender <> 'Male'",
    "dimensions": ["city_tier"],
    "measures": [
        {"name": "customers", "column": "*", "aggregate": "rows"},
        {
            "name": "top_cashback",
            "column": "cashback_amount",
            "aggregate": "quantile",
            "quantile": 0.9,
        },
        {"name": "first_category", "column": "prefered_order_cat", "aggregate": "min"},
    ],
    "order": ["-city_tier"],
}


@pytest.fixture
def run(spark, small_dir, tmp_path, output):
    def invoke(*definitions):
        path = tmp_path / "reports.json"
        path.write_text(json.dumps(definitions))
        return cli.main(
            [
                "custom-reports",
                "--input",
                small_dir,
                "--definitions",
                str(path),
                "--output",
                output,
            ]
        )

    return invoke


def test_custom_report_matches_pandas(run, small_dir, capsys):
    assert run(REPORT_DEFINITION) == 0
    run_dir = capsys.readouterr().out.strip()
    customers = pd.read_parquet(f"{small_dir}/customer_snapshot.parquet")
    filtered = customers.query("cashback_amount > 150 and gender == 'Female'")
    expected = [
        (
            tier,
            len(group),
            pytest.approx(group.cashback_amount.quantile(0.9)),
            group.prefered_order_cat.min(),
        )
        for tier, group in filtered.groupby("city_tier")
    ]
    actual = [
        (
            int(row["city_tier"]),
            int(row["customers"]),
            float(row["top_cashback"]),
            row["first_category"],
        )
        for row in read_csv_output(f"{run_dir}/reports/big_spenders")
    ]
    assert actual == expected[::-1]
    measure_metadata = list(read_csv_output(f"{run_dir}/measures")[1].values())
    assert measure_metadata == [
        "big_spenders",
        "top_cashback",
        "cashback_amount",
        "quantile",
        "0.9",
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"table": "nothing"}, "no table"),
        ({"name": "../elsewhere"}, "names consist of"),
        ({"name": "BIG_spenders"}, "a name of its own"),
        ({"filter": "tenure >"}, "filter cannot be read"),
        ({"filter": "height > 1"}, "filter cannot be read"),
        ({"dimensions": ["city_tier", "height"]}, "no column height"),
        ({"order": ["tenure"]}, "cannot be ordered"),
        ({"measures": []}, "no measure"),
        (
            {"measures": [{"name": "x", "column": "tenure", "aggregate": "mode"}]},
            "unknown aggregate",
        ),
        (
            {"measures": [{"name": "x", "column": "tenure", "aggregate": "quantile"}]},
            "from 0 to 1",
        ),
        (
            {"measures": [{"name": "x", "column": "gender", "aggregate": "mean"}]},
            "no number",
        ),
        (
            {
                "measures": [
                    {"name": "city_tier", "column": "tenure", "aggregate": "max"}
                ]
            },
            "same name",
        ),
        ({"colour": "red"}, "malformed"),
    ],
)
def test_invalid_definition_is_rejected_before_writing_output(
    run, output, capsys, change, complaint
):
    assert (
        run(REPORT_DEFINITION, {**REPORT_DEFINITION, "name": "second", **change}) == 1
    )
    assert complaint in capsys.readouterr().err
    assert not Path(output).exists()
