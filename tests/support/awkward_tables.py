"""Generate a data directory of small edge-case tables. All values, questions and usernames are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from churnforge.schema import BIGINT, CUSTOMERS, DOUBLE, TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "全部",
    " padded ",
    'a, "quoted"\nnote',
    "two\r\nlines",
    "bare\rreturn",
    "ends in return\r",
    "back\\slash\\",
    '\\"',
    '"',
    "#hash",
    "nul\0inside",
    "\0",
    "\N{BYTE ORDER MARK}marked",
    '",\n"',
    "\n",
    "\t",
    "${env:HOME}",
    "a.b`c",
    "a/b=c%20{d}",
    "ＣＯＤ",
    "😀",
    "long " * 100,
]

_NUMBERS = [
    None,
    math.nan,
    -0.0,
    *map(float, [0, -0.5, -3, 1, 1, 2, 3, 6, 6.5, 10, 12, 24, 25, 100, 130, 1e7]),
]
_CODES = [None, -1, 0, 1, 1, 2, 3, 10]
_SPELLING_VARIANTS = {
    "preferred_login_device": [
        "Phone",
        "Mobile",
        "Mobile Phone",
        "Computer",
        "phone",
        " Phone",
    ],
    "preferred_payment_mode": ["COD", "CC", "UPI", "Credit Card", "cod"],
    "prefered_order_cat": ["Mobile", "Mobile Phone", "Fashion", "fashion", "Grocery"],
    "gender": ["Female", "female", "Male"],
    "marital_status": ["Single", "Married"],
}
_QUESTIONS = [
    None,
    "",
    " \t\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}\n",
    "\N{ZERO WIDTH SPACE}",
    "系统中有多少用户？",
    "新用户 流失率",
    "流 失 比 例",
    "流\t失率",
    "流失人数",
    "哪个类别最受欢迎",
    "品类",
    "谁的风险最高",
    "任期",
    "生命周期",
    "下单",
    "note " * 500 + "订单",
    "hello",
]
_START_TIME = datetime(2024, 2, 28, 23, 0, tzinfo=timezone.utc)
_DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=10),
]


class _RandomValueGenerator:
    """Seeded random value generator. If `hollow` is set, every optional value is null."""

    def __init__(self, hollow: bool) -> None:
        self.random = random.Random(7)
        self.hollow = hollow

    def optional(self, values: list) -> object:
        return None if self.hollow else self.random.choice(values)

    def instant(self) -> datetime:
        return _START_TIME + timedelta(
            minutes=self.random.choice([0, 0, 59, 60, 61, 1500, 3000])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Duplicate a few rows and add skew by repeating one row until it is about a third of the table."""
        all_rows = rows + self.random.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
        self.random.shuffle(all_rows)
        return all_rows

    def customer(self, **overrides: object) -> dict:
        values_by_type = {DOUBLE: _NUMBERS, BIGINT: _CODES}
        row = {
            name: self.optional(
                values_by_type.get(data_type)
                or [None, *_SPELLING_VARIANTS[name] * 8, *EDGE_CASE_TEXTS]
            )
            for name, data_type in CUSTOMERS.types.items()
        }
        ids = [*[None] * 5, *[0] * 10, *range(2**40, 2**40 + 300, 3)]
        return {
            **row,
            "customer_id": self.optional(ids),
            "churn": self.optional([None, 2, *[0, 0, 1] * 5]),
            **overrides,
        }


def write(data_dir: Path, hollow: bool = False) -> str:
    generator = _RandomValueGenerator(hollow)
    choice = generator.random.choice
    optional = generator.optional
    updates = []
    for update_id in range(300):
        event_time = generator.instant()
        exported_at = optional([None, *[event_time] * 9])
        updates.append(
            generator.customer(
                update_id=update_id,
                exported_at=exported_at,
                received_at=event_time + choice(_DELAYS),
            )
        )
    listings = [
        {
            "product_id": optional([None, 2**62 + 1, *range(40)]),
            "category": optional([None, "家电", "服饰", "ｚ", "😀", ""]),
            "subcategory": optional([None, "a", "a", "b"]),
            "title": optional([None, *EDGE_CASE_TEXTS]),
            "price": optional(
                [*_NUMBERS, 0.1 + 0.2, 1e-7, 999.99, 1000.0, 1000.0, 1500.0]
            ),
            "province": optional(
                [None, "广东", "广东", "广东", "广东省", " 广东", "江苏", "浙江"]
            ),
            "sales_text": optional([None, "500+", *EDGE_CASE_TEXTS]),
        }
        for _ in range(300)
    ]
    usernames = ["shared", "shared", "first", "second"]
    categories = [
        None,
        "unknown",
        *_SPELLING_VARIANTS["prefered_order_cat"],
        *EDGE_CASE_TEXTS,
    ]
    tables = {
        "raw_customers": generator.with_copies(
            [generator.customer() for _ in range(300)]
        ),
        "customer_snapshot": [
            generator.customer(
                customer_id=2**40 + i,
                churn=int(i % 4 == 0),
                complain=choice([0, 0, 1, 2]),
            )
            for i in range(200)
        ],
        "customer_updates": generator.with_copies(updates),
        "product_listings": generator.with_copies(listings),
        "assistant_questions": generator.with_copies(
            [
                dict(
                    question_id=n,
                    asked_at=generator.instant(),
                    username=choice(usernames),
                    question=optional(_QUESTIONS),
                )
                for n in range(200)
            ]
        ),
        "dashboard_requests": generator.with_copies(
            [
                dict(
                    request_id=n,
                    requested_at=generator.instant(),
                    username=choice(usernames),
                    category=optional(categories),
                )
                for n in range(100)
            ]
        ),
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )
