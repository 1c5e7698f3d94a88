"""A synthetic snapshot with the public churn dataset's group sizes must reproduce its published metrics."""

import json

import pytest

from churnforge import domain
from churnforge.plans import dashboard, segments
from churnforge.schema import TABLE_SCHEMAS
from tests.support.awkward_tables import write_table
from tests.support.compare import rows_of

# (sample tenure, user count, churned user count) for each lifecycle stage.
EXPECTED_LIFECYCLE_STAGES = [
    (0, 508, 272),
    (3, 1642, 425),
    (9, 1584, 156),
    (20, 1467, 95),
    (30, 429, 0),
]
FASHION_USERS = 826
FASHION_CHURNERS = 128
FASHION_ORDERS = 3197
ALL_ORDERS = 16_675
EXPECTED_KPI_CARDS = [
    ("总用户数", "5,630", "人"),
    ("流失用户", "948", "人"),
    ("总体流失率", "16.8%", "用户占比"),
    ("平均订单数", "2.96", "单/人"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    customers = [
        (int(n < churners), tenure)
        for tenure, users, churners in EXPECTED_LIFECYCLE_STAGES
        for n in range(users)
    ]
    customers.sort(reverse=True)
    first_fashion_id = sum(churn for churn, _ in customers) - FASHION_CHURNERS
    order_counts = {first_fashion_id: FASHION_ORDERS, 0: ALL_ORDERS - FASHION_ORDERS}
    other_categories = domain.EXPECTED_VALUES["prefered_order_cat"][1:]
    tables = {
        "customer_snapshot": [
            {
                "customer_id": n,
                "churn": churn,
                "tenure": tenure,
                "order_count": order_counts.get(n, 0),
                "prefered_order_cat": (
                    "Fashion"
                    if 0 <= n - first_fashion_id < FASHION_USERS
                    else other_categories[n % 4]
                ),
            }
            for n, (churn, tenure) in enumerate(customers)
        ],
        "dashboard_requests": [
            {"request_id": 1},
            {"request_id": 2, "category": "Fashion"},
        ],
        "assistant_questions": [
            {"question_id": 1, "question": "系统中有多少用户？"},
            {"question_id": 2, "question": " "},
        ],
    }
    folder = tmp_path_factory.mktemp("published")
    for name, rows in tables.items():
        write_table(
            folder / f"{name}.parquet",
            name,
            [dict.fromkeys(TABLE_SCHEMAS[name].names) | row for row in rows],
        )
    return str(folder)


def test_churn_by_lifecycle(spark, data_dir):
    actual = {
        row.stage: (row.users, row.churned)
        for row in segments.churn_by_lifecycle(spark, data_dir).collect()
    }
    assert [actual[stage] for stage in domain.STAGES] == [
        stage[1:] for stage in EXPECTED_LIFECYCLE_STAGES
    ]


def test_dashboard_kpi_cards_options_and_risk_insight(spark, data_dir):
    elements = sorted(dashboard.dashboard_job(spark, data_dir).collect())
    assert [row[2:] for row in elements if row.section == "card"] == EXPECTED_KPI_CARDS
    options = [row.label for row in elements if row.section == "option"]
    assert (options[0], len(options)) == ("全部", 6)
    [insight] = [row.value for row in elements if row.section == "insight"]
    assert insight.startswith("新用户的流失率最高，为53.5%。")


def test_metrics_api_response(spark, data_dir, hollow_dir):
    [(*metrics, response)] = rows_of(dashboard.metrics_api_response(spark, data_dir))
    assert metrics == [
        5630,
        948,
        pytest.approx(0.16838365896980462),
        pytest.approx(2.9618117229129663),
    ]
    assert json.loads(response) == {
        "ok": True,
        "metrics": [
            dict(zip(("label", "value", "note"), card)) for card in EXPECTED_KPI_CARDS
        ],
    }
    response_without_orders = json.loads(
        dashboard.metrics_api_response(spark, hollow_dir).first().response
    )
    assert response_without_orders["metrics"][3] == {
        "label": "平均订单数",
        "value": None,
        "note": "单/人",
    }


def test_dashboard_category_rows(spark, data_dir):
    rows = dashboard.dashboard_category_rows(spark, data_dir).collect()
    assert sum(row.request_id == 1 for row in rows) == 5
    filtered_rows = [
        (row.category, row.users, row.churn_rate, row.avg_orders)
        for row in rows
        if row.request_id == 2
    ]
    assert filtered_rows == [("Fashion", 826, "15.5%", "3.87")]


def test_assistant_answers_user_count_and_rejects_blank_question(spark, data_dir):
    answered, blank = sorted(dashboard.answer_questions_job(spark, data_dir).collect())
    assert (answered.intent, blank.intent) == ("users", "rejected")
    assert "5,630" in answered.answer
