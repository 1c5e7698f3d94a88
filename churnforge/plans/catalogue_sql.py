"""DuckDB reference queries for `plans.catalogue`."""

from churnforge.plans.shared_sql import LISTINGS, render_per_column, union
from churnforge.schema import PRODUCTS

_PRICE_FIGURES = """count(product_id) AS products,
    round_even(avg(price), 2) AS avg_price, round_even(median(price), 2) AS median_price"""

CATALOGUE_EXPLORATION_JOB = f"""
SELECT *, row_number() OVER (ORDER BY avg_price DESC NULLS LAST, category) AS sort_order
FROM (
    SELECT category, count(*) AS listings, {_PRICE_FIGURES}
    FROM {LISTINGS} WHERE category IS NOT NULL GROUP BY category
)
"""

_NO_EMPTY_TEXT = render_per_column(
    "nullif({name}, '') AS {name}",
    ["category", "subcategory", "title", "province", "sales_text"],
)
EXPORT_CATALOGUE_CSV = f"SELECT * REPLACE ({_NO_EMPTY_TEXT}) FROM {LISTINGS}"

_COLUMN_COUNTS = """SELECT '{name}' AS column_name, {ordinal}::BIGINT AS ordinal,
    replace(lower(typeof(any_value({name}))), 'varchar', 'string') AS data_type,
    count(*) AS row_count, count({name}) AS non_null_count, count(*) - count({name}) AS null_count
FROM listings"""
CATALOGUE_OVERVIEW = f"""
WITH listings AS {LISTINGS}
SELECT *, row_number() OVER (ORDER BY null_count DESC, ordinal) AS sort_order
FROM ({union(_COLUMN_COUNTS, PRODUCTS.names)})
"""

CATALOGUE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY product_id NULLS LAST, category NULLS LAST, price NULLS LAST) - 1
    AS row_index, product_id, category, price
FROM {LISTINGS} QUALIFY row_index <= 4
"""

CATALOGUE_FILTER_COUNTS = f"""
WITH l AS {LISTINGS}, counted (filter_name, listings) AS (
    SELECT 'guangdong', count(*) FROM l WHERE province = '广东'
    UNION ALL SELECT 'guangdong_premium', count(*) FROM l WHERE province = '广东' AND price >= 1000
    UNION ALL SELECT 'zhejiang_jiangsu', count(*) FROM l WHERE province IN ('浙江', '江苏')
    UNION ALL SELECT 'guangdong_jiangsu', count(*) FROM l WHERE province IN ('广东', '江苏')
)
SELECT *, listings / (SELECT nullif(count(*), 0) FROM l) AS share FROM counted
"""

TOP_PRICED_PRODUCTS = f"""
SELECT row_number() OVER (
        ORDER BY price DESC, product_id NULLS LAST, category NULLS LAST, subcategory NULLS LAST,
            sales_text NULLS LAST
    ) AS sort_order, product_id, category, subcategory, price, province, sales_text
FROM {LISTINGS} WHERE province = '广东' AND price >= 1000 QUALIFY sort_order <= 10
"""

CATALOGUE_SORTED_BY_PRICE = f"""
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, product_id NULLS LAST, category NULLS LAST)
    AS sort_order, product_id, category, price
FROM {LISTINGS}
"""

PRICE_DESCRIBE = f"""
SELECT count(price) AS price_count, round_even(avg(price), 2) AS mean_price,
    round_even(stddev_samp(price), 2) AS std_price, round_even(min(price), 2) AS min_price,
    round_even(quantile_cont(price, 0.25), 2) AS q1, round_even(median(price), 2) AS median_price,
    round_even(quantile_cont(price, 0.75), 2) AS q3, round_even(max(price), 2) AS max_price
FROM {LISTINGS}
"""

PROVINCE_PRICE_SUMMARY = f"""
SELECT province, {_PRICE_FIGURES} FROM {LISTINGS} WHERE province IN ('广东', '江苏') GROUP BY province
"""

TOP_CATEGORIES_PER_PROVINCE = """
SELECT province, row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, category) AS sort_order,
    category, count(*) AS listings
FROM product_listings WHERE province IS NOT NULL AND category IS NOT NULL
GROUP BY province, category QUALIFY sort_order <= 3
"""

SUBCATEGORY_PRICE_OUTLIERS = f"""
WITH listings AS {LISTINGS}, fences AS (
    SELECT category, subcategory, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM listings GROUP BY category, subcategory
)
SELECT product_id, category, subcategory, price, lower_fence, upper_fence,
    if(price < lower_fence, 'low', 'high') AS side
FROM listings JOIN fences USING (category, subcategory)
WHERE lower_fence - price > 1e-9 OR price - upper_fence > 1e-9
"""
