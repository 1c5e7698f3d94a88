"""DuckDB SQL equivalents of the `plans.quality` queries."""

from churnforge.domain import CORE_COLUMNS
from churnforge.plans.shared_sql import RAW, SNAPSHOT, render_per_column, union
from churnforge.reports.topics import TOPIC_DIMENSIONS
from churnforge.schema import CUSTOMERS, STRING

_COLUMN_QUALITY = """SELECT '{name}' AS column_name, {ordinal}::BIGINT AS ordinal,
    replace(lower(typeof(any_value({name}))), 'varchar', 'string') AS data_type,
    count(*) - count({name}) AS null_count,
    round_even(10000 * null_count / nullif(count(*), 0), 0) / 100 AS null_pct,
    count(DISTINCT {name}) AS distinct_count
FROM profiled"""


def quality_report_sql(rows: str, columns: list[str]) -> str:
    return f"WITH profiled AS (FROM {rows}) {union(_COLUMN_QUALITY, columns)}"


QUALITY_REPORT = quality_report_sql(RAW, CUSTOMERS.names)

_NUMBER_COLUMNS = [
    name for name in CUSTOMERS.names[1:] if CUSTOMERS.types[name] != STRING
]
_COLUMN_STATISTICS = """SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM sheet)"""
NUMERIC_PROFILE = f"WITH sheet AS {RAW} {union(_COLUMN_STATISTICS, _NUMBER_COLUMNS)}"

_FREQUENCIES = """SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS row_count
FROM raw_customers GROUP BY ALL"""
_SPELLED = [
    "churn",
    "preferred_login_device",
    "preferred_payment_mode",
    "prefered_order_cat",
]
RAW_VALUE_COUNTS = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS sort_order
FROM ({union(_FREQUENCIES, _SPELLED)}) WHERE value IS NOT NULL
"""

DUPLICATE_AUDIT = f"""
WITH sheet AS {RAW}
SELECT *, duplicate_ids = 0 AS id_is_unique FROM (
    SELECT count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sheet)) AS duplicate_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM sheet)) AS duplicate_ids
    FROM sheet
)
"""

_DISAGREEMENTS = render_per_column(
    "CASE WHEN count(DISTINCT {name}) + max({name} IS NULL)::INT > 1 THEN '{name}' END",
    CUSTOMERS.names,
)
REPEATED_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT sheet) AS versions,
    concat_ws(',', {_DISAGREEMENTS}) AS differing_columns
FROM {RAW} AS sheet WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

_NULL_CELLS = "count(*) - count({name})"
_OBSERVATIONS = f"""SELECT '{{name}}' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE {{name}})) AS column_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM {{name}})) AS duplicate_ids,
    count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS bad_labels,
    2 - count(DISTINCT churn) FILTER (churn IN (0, 1)) AS absent_labels,
    {render_per_column(_NULL_CELLS, CUSTOMERS.names, " + ")} AS all_nulls,
    {render_per_column(_NULL_CELLS, CORE_COLUMNS, " + ")} AS core_nulls
FROM {{name}}_rows"""
ACCEPTANCE_REPORT = f"""
WITH raw_customers_rows AS {RAW}, customer_snapshot_rows AS {SNAPSHOT},
    observations AS ({union(_OBSERVATIONS, ["raw_customers", "customer_snapshot"])})
SELECT *, CASE check_name WHEN 'row_count' THEN observed > 0 WHEN 'column_count' THEN observed = 20
    ELSE observed = 0 END AS passed
FROM (UNPIVOT observations ON * EXCLUDE (table_name) INTO NAME check_name VALUE observed)
"""

_GROUP_SIZES = """SELECT '{name}' AS dimension, count(DISTINCT {name}) AS group_count,
    count(customer_id) AS report_total
FROM sheet WHERE {name} IS NOT NULL"""
_DIMENSIONS = ["tenure" if name == "stage" else name for name in TOPIC_DIMENSIONS]
RECONCILE_TOTALS = f"""
WITH sheet AS {RAW}, reports AS (
    {union(_GROUP_SIZES, _DIMENSIONS)}
    UNION ALL SELECT 'tenure+complain', count(DISTINCT (tenure, complain)), count(customer_id)
    FROM sheet WHERE tenure IS NOT NULL AND complain IS NOT NULL
)
SELECT *, table_total - report_total AS lost_rows, table_total = report_total AS reconciled
FROM (SELECT *, (SELECT count(*) FROM sheet) AS table_total FROM reports)
"""

_CODED = [
    *_SPELLED,
    "complain",
    "city_tier",
    "satisfaction_score",
    "gender",
    "marital_status",
]
DOMAIN_DIFFERENCE = f"""
WITH observed AS ({union(_FREQUENCIES, _CODED)}), expected AS (
    SELECT column_name, unnest(allowed) AS value FROM (VALUES
        ('churn', ['0', '1']),
        ('complain', ['0', '1']),
        ('city_tier', ['1', '2', '3']),
        ('satisfaction_score', ['1', '2', '3', '4', '5']),
        ('gender', ['Female', 'Male']),
        ('marital_status', ['Divorced', 'Married', 'Single']),
        ('preferred_login_device', ['Computer', 'Mobile Phone']),
        ('preferred_payment_mode', ['Cash on Delivery', 'Credit Card', 'Debit Card', 'E wallet', 'UPI']),
        ('prefered_order_cat', ['Fashion', 'Grocery', 'Laptop & Accessory', 'Mobile Phone', 'Others'])
    ) AS domains (column_name, allowed)
)
SELECT coalesce(o.column_name, e.column_name) AS column_name, coalesce(o.value, e.value) AS value,
    coalesce(o.row_count, 0) AS row_count,
    CASE WHEN e.column_name IS NULL THEN 'unexpected' WHEN o.column_name IS NULL THEN 'missing'
        ELSE 'ok' END AS status
FROM observed o FULL JOIN expected e ON o.column_name = e.column_name AND o.value = e.value
"""
