"""DuckDB SQL equivalents of the `plans.modelling` queries that need no train/test split or trained model."""

from churnforge.plans.shared_sql import (
    IS_MOBILE_LOGIN_EXPR,
    RAW,
    SNAPSHOT,
    STAGE_EXPR,
    NORMALIZED_CATEGORY_EXPRS,
    UPDATES,
    render_per_column,
    union,
)
from churnforge.schema import CUSTOMERS, STRING

_NUMBERS = [
    *(name for name in CUSTOMERS.names[2:] if CUSTOMERS.types[name] != STRING),
    "is_mobile_login",
]
_TEXTS = [
    *(name for name in CUSTOMERS.names if CUSTOMERS.types[name] == STRING),
    "tenure_group",
]
_DERIVED = f"{STAGE_EXPR} AS tenure_group, {IS_MOBILE_LOGIN_EXPR}"

_SCALING = """SELECT '{name}' AS feature, 'num' AS matrix_block, any_value(fill) AS fill_number,
    avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS scale,
    NULL::VARCHAR AS fill_text, NULL::VARCHAR[] AS known
FROM (
    SELECT fill, coalesce({name}, fill) AS x
    FROM (SELECT {name}, (SELECT coalesce(median({name}::DOUBLE), 0) FROM train) AS fill FROM train)
)"""
_ENCODING = """SELECT '{name}', 'cat', NULL, NULL, NULL,
    first({name} ORDER BY n DESC, {name}), list({name} ORDER BY {name})
FROM (SELECT {name}, count(*) AS n FROM train WHERE {name} IS NOT NULL GROUP BY {name})"""
_WITH_LEARNED = f"""
WITH train AS (SELECT *, {_DERIVED} FROM {SNAPSHOT}),
    learned AS MATERIALIZED ({union(_SCALING, _NUMBERS)} UNION ALL {union(_ENCODING, _TEXTS)})"""

FIT_PREPROCESSOR = f"""{_WITH_LEARNED}
SELECT * EXCLUDE (known),
    CASE WHEN matrix_block = 'cat' THEN coalesce(array_to_string(known, '|'), '') END AS categories
FROM learned
"""

_SCALED = """(SELECT (coalesce({name}, fill_number) - center) / scale FROM learned WHERE feature = '{name}')
    AS num__{name}"""
_ACTIVE = """(SELECT 'cat__{name}_' || coalesce({name}, fill_text) FROM learned
    WHERE feature = '{name}' AND list_contains(known, coalesce({name}, fill_text)))"""
ENCODE_NEW_CUSTOMERS = f"""{_WITH_LEARNED}
SELECT update_id, {render_per_column(_SCALED, _NUMBERS)}, concat_ws('|', {render_per_column(_ACTIVE, _TEXTS)}) AS active_categories
FROM (SELECT *, {_DERIVED} FROM (SELECT DISTINCT * REPLACE ({NORMALIZED_CATEGORY_EXPRS}) FROM {UPDATES}))
"""

BALANCED_CLASS_WEIGHTS = """
SELECT customer_id, churn, count(*) OVER (PARTITION BY churn) AS class_size,
    count(*) OVER () / (2 * class_size) AS weight
FROM customer_snapshot
"""

RULE_CLASSIFIER = f"""
SELECT customer_id, churn AS actual_churn, if(tenure <= 3 AND complain = 1, 1, 0)::BIGINT AS predicted_churn,
    churn = predicted_churn AS prediction_correct, churn = 1 AND predicted_churn = 1 AS churner_found
FROM {SNAPSHOT}
"""

_OUTCOMES = """SELECT '{name}' AS model, count(*) AS total,
    count(*) FILTER (churn = 0 AND {name} = 0) AS tn, count(*) FILTER (churn = 0 AND {name} = 1) AS fp,
    count(*) FILTER (churn = 1 AND {name} = 0) AS fn, count(*) FILTER (churn = 1 AND {name} = 1) AS tp
FROM judged"""
RULE_AND_BASELINE_METRICS = f"""
WITH judged AS (
    SELECT churn, if(tenure <= 3 AND complain = 1, 1, 0) AS hand_rule,
        (SELECT (avg(churn) > 0.5)::INT FROM customer_snapshot) AS baseline
    FROM {RAW} WHERE churn IN (0, 1)
), outcomes AS ({union(_OUTCOMES, ["baseline", "hand_rule"])})
SELECT model, CASE WHEN model = 'baseline' THEN (SELECT avg(churn) FROM customer_snapshot) END AS prior,
    tn, fp, fn, tp, total, fp + tp AS predicted_churn_count, if(total = 0, 0, (tn + tp) / total) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS churn_recall
FROM outcomes
"""

_SHARES = """(
    SELECT {name} AS x, count_if(side = 'train') AS t, count_if(side = 'new') AS n,
        t / nullif(sum(t) OVER (), 0) - n / nullif(sum(n) OVER (), 0) AS gap
    FROM sides WHERE x IS NOT NULL GROUP BY x
)"""
_NULL_SHARES = """'{name}' AS feature,
    (SELECT avg(({name} IS NULL)::INT) FROM sides WHERE side = 'train') AS train_null_share,
    (SELECT avg(({name} IS NULL)::INT) FROM sides WHERE side = 'new') AS new_null_share"""
_NUMBER_DRIFT = f"""SELECT {_NULL_SHARES},
    coalesce(sum(n) FILTER (below = 0 OR above = 0), 0)::BIGINT AS unseen_rows, max(abs(gaps)) AS distance
FROM (
    SELECT n, sum(t) OVER (ORDER BY x) AS below, sum(t) OVER (ORDER BY x DESC) AS above,
        sum(gap) OVER (ORDER BY x) AS gaps
    FROM {_SHARES}
)"""
_TEXT_DRIFT = f"SELECT {_NULL_SHARES}, coalesce(sum(n) FILTER (t = 0), 0)::BIGINT, sum(abs(gap)) / 2 FROM {_SHARES}"

FEATURE_DRIFT_REPORT = f"""
WITH sides AS MATERIALIZED (
    SELECT *, {_DERIVED} FROM (
        SELECT 'train' AS side, * FROM {SNAPSHOT}
        UNION ALL SELECT 'new', * REPLACE ({NORMALIZED_CATEGORY_EXPRS}) FROM (SELECT DISTINCT * FROM {RAW})
    )
)
{union(_NUMBER_DRIFT, _NUMBERS)}
UNION ALL {union(_TEXT_DRIFT, _TEXTS)}
"""
