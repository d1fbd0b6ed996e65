"""Reference DuckDB SQL for the exact credit queries, written against the source tables.

These statements are not optimized for scale. The tests use them to compute expected results.
"""

from __future__ import annotations

from rowcast.plans.credit.accounts import (
    BILL_COLUMNS,
    CATEGORY_CODE_COLUMNS,
    DEFAULT_FLAG,
    FEATURES,
    PAYMENT_COLUMNS,
    RAW_FEATURES,
    PAY_STATUS_COLUMNS,
)
from rowcast.plans.sql_parts import (
    correlation,
    safe_cast_double,
    safe_cast_bigint,
    is_train,
    percent,
    round_half_up,
    unpivot_columns,
)

_TOTALS = f"{' + '.join(PAYMENT_COLUMNS)} AS total_paid_6m, {' + '.join(BILL_COLUMNS)} AS total_billed_6m"

TYPED_FEATURES = ", ".join(
    [
        *[f"{safe_cast_bigint(name)} AS {name}" for name in CATEGORY_CODE_COLUMNS],
        "age",
        *[f"{safe_cast_double(name)} AS {name}" for name in PAY_STATUS_COLUMNS],
        *BILL_COLUMNS,
        *PAYMENT_COLUMNS,
        f"{safe_cast_bigint(DEFAULT_FLAG)} AS {DEFAULT_FLAG}",
        _TOTALS,
    ]
)

_AGE_GROUP = """
CASE WHEN age < 30 THEN 'under 30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
     WHEN age < 60 THEN '50-59' ELSE '60+' END
"""

_ACCOUNTS = f"""
WITH typed AS (SELECT id, limit_balance AS credit_limit, {TYPED_FEATURES} FROM credit_accounts),
split AS (SELECT *, {is_train("id")} AS is_train FROM typed)
"""

_CELLS = f"""{_ACCOUNTS},
cells AS ({unpivot_columns("split", ["credit_limit", *FEATURES], keep="id, credit_limit, is_train")})
"""

FEATURE_VIEW = f"""
SELECT id, limit_balance AS credit_limit, {", ".join(RAW_FEATURES)}, {_TOTALS}
FROM credit_accounts WHERE limit_balance IS NOT NULL
"""

PREPARED_TABLE = f"{_ACCOUNTS} SELECT * FROM typed"

SPLIT_TABLE = f"{_ACCOUNTS} SELECT * FROM split"

SCENARIO_TABLE = f"""{_ACCOUNTS},
altered AS (
    SELECT scenario, id, credit_limit, {", ".join(CATEGORY_CODE_COLUMNS)}, age + coalesce(age_shift, 0) AS age,
        {", ".join(f"{name} + coalesce(status_shift, 0) AS {name}" for name in PAY_STATUS_COLUMNS)},
        {", ".join(f"{name} * coalesce(bill_factor, 1) AS {name}" for name in BILL_COLUMNS)},
        {", ".join(f"{name} * coalesce(payment_factor, 1) AS {name}" for name in PAYMENT_COLUMNS)},
        {DEFAULT_FLAG}
    FROM split, credit_scenarios WHERE NOT is_train
)
SELECT *, {_TOTALS} FROM altered
"""

NULL_AUDIT = """
SELECT count(*) AS total_rows, count(*) - count(limit_balance) AS null_limit,
    count(*) - count(age) AS null_age, count(*) - count(sex) AS null_sex
FROM credit_accounts WHERE limit_balance IS NOT NULL
"""

COLUMN_CATALOG = f"""
SELECT row_number() OVER () AS ordinal_position, column_name,
    replace(lower(column_type), 'varchar', 'string') AS data_type
FROM (DESCRIBE {FEATURE_VIEW})
"""

CAST_AUDIT = f"""
WITH texts AS (
    SELECT *, 'bigint' AS target_type, {safe_cast_bigint("value")} IS NOT NULL AS converts
    FROM ({unpivot_columns("credit_accounts", [*CATEGORY_CODE_COLUMNS, DEFAULT_FLAG], "VARCHAR")})
    UNION ALL
    SELECT *, 'double', {safe_cast_double("value")} IS NOT NULL FROM ({unpivot_columns("credit_accounts", PAY_STATUS_COLUMNS, "VARCHAR")})
), commonest AS (
    SELECT name, value AS top_failure, count(*) AS top_failure_rows
    FROM texts WHERE value IS NOT NULL AND NOT converts GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT name AS column_name, target_type, count(*) - count(value) AS null_rows,
    count(*) FILTER (converts) AS converted_rows, count(value) FILTER (NOT converts) AS failed_rows,
    any_value(top_failure) AS top_failure, coalesce(any_value(top_failure_rows), 0) AS top_failure_rows
FROM texts LEFT JOIN commonest USING (name) GROUP BY name, target_type
"""

LIMIT_DECILES = f"""
SELECT percentile, {round_half_up("min(limit_balance)")} AS min_value, {round_half_up("max(limit_balance)")} AS max_value,
    count(*) AS count
FROM (SELECT limit_balance, ntile(10) OVER (ORDER BY limit_balance NULLS FIRST) AS percentile FROM credit_accounts)
GROUP BY percentile ORDER BY percentile
"""

AGE_BANDS = f"""
SELECT row_number() OVER (ORDER BY min(age) NULLS FIRST) AS row_no, {_AGE_GROUP} AS age_group, count(*) AS amount,
    {round_half_up(percent("count(*)", "sum(count(*)) OVER ()"))} AS percent, {round_half_up("avg(limit_balance)")} AS avg_limit
FROM credit_accounts GROUP BY age_group
"""

LIMIT_CORRELATIONS = f"""{_ACCOUNTS}
SELECT {round_half_up(correlation("credit_limit", "age"), 4)} AS corr_age,
    {round_half_up(correlation("credit_limit", "pay_0"), 4)} AS corr_pay_0,
    {round_half_up(correlation("credit_limit", "bill_amt_1"), 4)} AS corr_bill_1,
    {round_half_up(correlation("credit_limit", "pay_amt_1"), 4)} AS corr_pay_amt_1,
    {round_half_up(correlation("credit_limit", "total_billed_6m"), 4)} AS corr_total_billed,
    {round_half_up(correlation("credit_limit", "total_paid_6m"), 4)} AS corr_total_paid,
    {round_half_up(correlation("credit_limit", DEFAULT_FLAG), 4)} AS corr_default
FROM typed
"""

RANK_CORRELATIONS = f"""{_CELLS},
ranked AS (
    SELECT name,
        rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS x,
        rank() OVER (PARTITION BY name ORDER BY credit_limit)
            + (count(*) OVER (PARTITION BY name, credit_limit) - 1) / 2 AS y
    FROM cells
    WHERE value IS NOT NULL AND credit_limit IS NOT NULL
        AND name IN ('age', 'pay_0', 'bill_amt_1', 'pay_amt_1', 'total_billed_6m', 'total_paid_6m', '{DEFAULT_FLAG}')
)
SELECT name AS feature, count(*) AS pairs, {correlation("x", "y")} AS spearman FROM ranked GROUP BY name
"""

CORRELATION_MATRIX = f"""{_CELLS}
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pairs,
    {correlation("a.value", "b.value")} AS correlation
FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.name < b.name GROUP BY a.name, b.name
"""

COLUMN_PROFILE = f"""{_CELLS}
SELECT name AS column_name, count(*) AS n, count(*) - count(value) AS null_rows, min(value) AS min,
    quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.5) AS median, avg(value) AS mean,
    quantile_disc(value, 0.75) AS q3, max(value) AS max, stddev_samp(value) AS std_dev
FROM cells GROUP BY name
"""

ACCOUNT_DECILES = """
SELECT id, branch_id, limit_balance AS credit_limit,
    ntile(10) OVER (ORDER BY limit_balance NULLS FIRST, id) AS decile,
    ntile(10) OVER (PARTITION BY branch_id ORDER BY limit_balance NULLS FIRST, id) AS branch_decile
FROM credit_accounts
"""

FEATURE_DECILES = f"""{_CELLS},
tiled AS (
    SELECT *, ntile(10) OVER (PARTITION BY name ORDER BY value NULLS FIRST, id) AS decile
    FROM cells WHERE name IN ('age', 'bill_amt_1', 'pay_amt_1', 'total_billed_6m', 'total_paid_6m')
)
SELECT name AS feature, decile, count(*) AS amount, min(value) AS min_value, max(value) AS max_value,
    avg(credit_limit) AS avg_limit
FROM tiled GROUP BY name, decile
"""

PROFILE_BY_BRANCH = f"""
SELECT branch_id, count(*) AS amount, {percent("count(*)", "sum(count(*)) OVER ()")} AS percent,
    avg(limit_balance) AS mean_limit, quantile_disc(limit_balance, 0.25) AS q1_limit,
    quantile_disc(limit_balance, 0.5) AS median_limit, quantile_disc(limit_balance, 0.75) AS q3_limit,
    100 * avg({safe_cast_bigint(DEFAULT_FLAG)}) AS default_rate_percent
FROM credit_accounts GROUP BY branch_id
"""

BRANCH_REGRESSIONS = f"""
WITH points AS (SELECT branch_id, {" + ".join(PAYMENT_COLUMNS)} AS x, limit_balance AS y FROM credit_accounts),
lines AS (
    SELECT branch_id, count(x + y) AS pairs, pairs >= 10 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AS fits,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, {correlation("x", "y")} AS correlation
    FROM points GROUP BY branch_id
)
SELECT branch_id, pairs, if(fits, slope, NULL) AS slope, if(fits, intercept, NULL) AS intercept,
    if(fits, correlation, NULL) AS correlation
FROM lines
"""

MONTHLY_REPAYMENT = f"""{_ACCOUNTS},
history AS (
    SELECT unnest(range(1, 7)) AS month_no, unnest([{", ".join(PAY_STATUS_COLUMNS)}]) AS status,
        unnest([{", ".join(BILL_COLUMNS)}]) AS bill, unnest([{", ".join(PAYMENT_COLUMNS)}]) AS payment, {DEFAULT_FLAG}
    FROM typed
)
SELECT month_no, status, count(*) AS amount, {percent("count(*)", "(SELECT count(*) FROM typed)")} AS percent,
    avg(bill) AS mean_bill, avg(payment) AS mean_payment, 100 * avg({DEFAULT_FLAG}) AS default_rate_percent
FROM history GROUP BY month_no, status
"""

SPLIT_BALANCE = f"""{_CELLS}
SELECT name AS column_name, count(value) FILTER (is_train) AS train_values,
    count(value) FILTER (NOT is_train) AS test_values,
    avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS test_mean,
    (test_mean - train_mean)
        / nullif(sqrt((var_samp(value) FILTER (is_train) + var_samp(value) FILTER (NOT is_train)) / 2), 0)
        AS std_difference
FROM cells GROUP BY name
"""

APPLICATION_DRIFT = f"""{_CELLS},
applications AS (SELECT DISTINCT application_id, {TYPED_FEATURES} FROM credit_applications),
both_sides AS (
    SELECT name, value, false AS is_new FROM cells WHERE name <> 'credit_limit'
    UNION ALL {unpivot_columns("applications", FEATURES, keep="true")}
), edges AS (
    SELECT name, list_distinct(quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
    FROM cells GROUP BY name
), bins AS (
    SELECT name, if(value IS NULL, NULL, len([edge FOR edge IN edges IF edge < value])) AS bin,
        count(*) FILTER (NOT is_new) AS accounts, count(*) FILTER (is_new) AS applications
    FROM both_sides JOIN edges USING (name) GROUP BY name, bin
), shares AS (
    SELECT name, greatest(accounts / sum(accounts) OVER (PARTITION BY name), 0.0001) AS a,
        greatest(applications / sum(applications) OVER (PARTITION BY name), 0.0001) AS b
    FROM bins
), means AS (
    SELECT name, avg(value) FILTER (NOT is_new) AS account_mean, avg(value) FILTER (is_new) AS application_mean
    FROM both_sides GROUP BY name
)
SELECT name AS feature, count(*) AS bins, sum((b - a) * ln(b / a)) AS psi, account_mean, application_mean
FROM shares JOIN means USING (name) GROUP BY name, account_mean, application_mean
"""

IMPUTED_FEATURES = f"""{_ACCOUNTS},
means AS (SELECT avg(COLUMNS(* EXCLUDE (is_train))) FROM split WHERE is_train AND credit_limit IS NOT NULL)
SELECT split.id, split.credit_limit, is_train,
    {", ".join(f"coalesce(split.{name}, means.{name}, 0)::DOUBLE AS {name}" for name in FEATURES)}
FROM split, means
"""

BASELINE_EVALUATION = f"""{_ACCOUNTS},
labelled AS (SELECT *, if(is_train, credit_limit, NULL) AS known FROM split WHERE credit_limit IS NOT NULL),
predicted AS (
    SELECT credit_limit, is_train, avg(known) OVER () AS overall_mean,
        coalesce(avg(known) OVER (PARTITION BY education_level, {_AGE_GROUP}), overall_mean) AS segment_mean
    FROM labelled
)
SELECT name AS model, count(*) AS test_rows,
    {round_half_up("1 - avg((value - credit_limit) ^ 2) / nullif(var_pop(credit_limit), 0)", 4)} AS r_squared,
    {round_half_up("avg(abs(value - credit_limit))")} AS mae, {round_half_up("sqrt(avg((value - credit_limit) ^ 2))")} AS rmse
FROM ({unpivot_columns("predicted", ["overall_mean", "segment_mean"], keep="credit_limit, is_train")})
WHERE NOT is_train GROUP BY name
"""
