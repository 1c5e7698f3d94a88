"""Declared schemas for the shop's tables and layouts for uploaded sheets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class SheetColumn:
    """A table column and its header in workbooks and CSV files."""

    name: str
    data_type: DataType
    header: str


@dataclass(frozen=True)
class SheetLayout:
    """The layout of one kind of uploaded sheet. `tab` is the worksheet name, or None for the first worksheet."""

    kind: str
    tab: str | None
    columns: tuple[SheetColumn, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def header_of(self) -> dict[str, str]:
        return {column.name: column.header for column in self.columns}

    @property
    def types(self) -> dict[str, DataType]:
        return {column.name: column.data_type for column in self.columns}

    @property
    def schema(self) -> StructType:
        return _build_schema(**self.types)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Headers match the shop's source files exactly, including typos.
CUSTOMERS = SheetLayout(
    kind="customers",
    tab="E Comm",
    columns=(
        SheetColumn("customer_id", BIGINT, "CustomerID"),
        SheetColumn("churn", BIGINT, "Churn"),
        SheetColumn("tenure", DOUBLE, "Tenure"),
        SheetColumn("preferred_login_device", STRING, "PreferredLoginDevice"),
        SheetColumn("city_tier", BIGINT, "CityTier"),
        SheetColumn("warehouse_to_home", DOUBLE, "WarehouseToHome"),
        SheetColumn("preferred_payment_mode", STRING, "PreferredPaymentMode"),
        SheetColumn("gender", STRING, "Gender"),
        SheetColumn("hour_spend_on_app", DOUBLE, "HourSpendOnApp"),
        SheetColumn("number_of_device_registered", BIGINT, "NumberOfDeviceRegistered"),
        SheetColumn("prefered_order_cat", STRING, "PreferedOrderCat"),
        SheetColumn("satisfaction_score", BIGINT, "SatisfactionScore"),
        SheetColumn("marital_status", STRING, "MaritalStatus"),
        SheetColumn("number_of_address", BIGINT, "NumberOfAddress"),
        SheetColumn("complain", BIGINT, "Complain"),
        SheetColumn(
            "order_amount_hike_from_last_year", DOUBLE, "OrderAmountHikeFromlastYear"
        ),
        SheetColumn("coupon_used", DOUBLE, "CouponUsed"),
        SheetColumn("order_count", DOUBLE, "OrderCount"),
        SheetColumn("day_since_last_order", DOUBLE, "DaySinceLastOrder"),
        SheetColumn("cashback_amount", DOUBLE, "CashbackAmount"),
    ),
)

PRODUCTS = SheetLayout(
    kind="products",
    tab=None,
    columns=(
        SheetColumn("product_id", BIGINT, "商品id"),
        SheetColumn("category", STRING, "一级品类"),
        SheetColumn("subcategory", STRING, "二级品类"),
        SheetColumn("title", STRING, "商品标题"),
        SheetColumn("price", DOUBLE, "商品价格"),
        SheetColumn("province", STRING, "省份"),
        SheetColumn("sales_text", STRING, "商品销量"),
    ),
)

LAYOUTS = {layout.kind: layout for layout in (CUSTOMERS, PRODUCTS)}

UPLOADS_SCHEMA = _build_schema(
    file_id=BIGINT,
    file_name=STRING,
    kind=STRING,
    uploaded_at=TIMESTAMP,
    content=BinaryType(),
)

TABLE_SCHEMAS = {
    "raw_customers": CUSTOMERS.schema,
    "customer_snapshot": CUSTOMERS.schema,
    "customer_updates": _build_schema(
        update_id=BIGINT,
        exported_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **CUSTOMERS.types
    ),
    "product_listings": PRODUCTS.schema,
    "assistant_questions": _build_schema(
        question_id=BIGINT, asked_at=TIMESTAMP, username=STRING, question=STRING
    ),
    "dashboard_requests": _build_schema(
        request_id=BIGINT, requested_at=TIMESTAMP, username=STRING, category=STRING
    ),
    "workbook_files": UPLOADS_SCHEMA,
    "csv_files": UPLOADS_SCHEMA,
}
