"""What the exact churn queries compute, stated as plain DuckDB SQL over the source tables.

These statements sort and join without regard to scale. The tests compare the queries with them.
"""

from __future__ import annotations

from rowcast.plans.churn.subscribers import (
    COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    CATEGORICAL_FEATURES,
)
from rowcast.plans.sql_parts import (
    safe_cast_double,
    safe_cast_bigint,
    is_train,
    percent,
    round_half_up,
    unpivot_columns,
)

_COLUMNS = ", ".join(COLUMNS)

_SUBSCRIBERS = f"""
WITH split AS (
    SELECT *, if(churn = 'Yes', 1, 0)::BIGINT AS churn_label, {safe_cast_double("total_charges")} AS total_charges_num,
        {is_train("customer_id")} AS is_train
    FROM subscribers
)
"""

_TENURE_GROUP = """
CASE WHEN tenure < 12 THEN '0-11 months (new)' WHEN tenure < 24 THEN '12-23 months'
     WHEN tenure < 48 THEN '24-47 months' ELSE '48+ months (old)' END
"""

_CHURNED = "count(*) FILTER (churn = 'Yes')"
CHURN_COUNTS = f"count(*) AS total, {_CHURNED} AS churned, {round_half_up(percent(_CHURNED, 'count(*)'))} AS churn_rate_pct"

_FIELD = """("([^"]|"")*"|[^",]*)"""

PARSED_LINES = f"""
WITH split_lines AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD}(,{_FIELD}){{20}}') AS is_well_formed,
        [
            nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NA')
            FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)
        ] AS fields
    FROM subscriber_csv_lines
), lines AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line_text = '' THEN 'skipped'
        WHEN NOT is_well_formed THEN 'malformed'
        WHEN fields[3] IS NOT NULL AND {safe_cast_bigint("fields[3]")} IS NULL
            OR fields[6] IS NOT NULL AND {safe_cast_bigint("fields[6]")} IS NULL
            OR fields[19] IS NOT NULL AND {safe_cast_double("fields[19]")} IS NULL THEN 'mistyped'
        ELSE 'loaded' END AS fate
    FROM split_lines
)
"""


def _churn_rate_by_sql(column: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY churn_rate_pct DESC, {column} NULLS FIRST) AS row_no, *
    FROM (SELECT {column}, {CHURN_COUNTS} FROM subscribers GROUP BY {column})
    """


def _one_hot(column: str) -> str:
    return f"[(slot IS NOT DISTINCT FROM split.{column})::DOUBLE FOR slot IN learned.{column}]"


def _roc_auc(average_rank: str) -> str:
    churners = "sum(churn_label)"
    stayers = "sum(1 - churn_label)"
    ordered_pairs = (
        f"sum({average_rank} * churn_label) - {churners} * ({churners} + 1) / 2"
    )
    return f"({ordered_pairs}) / nullif({churners} * {stayers}, 0)"


SPLIT_TABLE = f"{_SUBSCRIBERS} SELECT * FROM split"

LATEST_UPDATES = """
SELECT * FROM subscriber_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""

UPSERT = f"""
WITH winners AS ({LATEST_UPDATES})
SELECT {_COLUMNS}, update_id FROM winners
UNION ALL
SELECT {_COLUMNS}, NULL FROM subscribers ANTI JOIN winners USING (customer_id)
"""

CSV_TYPE_INFERENCE = f"""{PARSED_LINES},
cells AS (
    SELECT unnest(range(1, 22)) AS ordinal_position, unnest({COLUMNS}) AS column_name, unnest(fields) AS field
    FROM lines ANTI JOIN (SELECT file_name, line_text FROM lines WHERE line_no = 1) USING (file_name, line_text)
    WHERE is_well_formed
), evidence AS (
    SELECT ordinal_position, column_name, count(*) - count(field) AS null_fields,
        count({safe_cast_bigint("field")}) AS integer_fields, count({safe_cast_double("field")}) - integer_fields AS decimal_fields,
        count(field) - integer_fields - decimal_fields AS text_fields
    FROM cells GROUP BY ordinal_position, column_name
)
SELECT ordinal_position, column_name,
    CASE WHEN text_fields > 0 OR integer_fields + decimal_fields = 0 THEN 'string'
         WHEN decimal_fields > 0 THEN 'double' ELSE 'bigint' END AS data_type,
    null_fields, integer_fields, decimal_fields, text_fields
FROM evidence
"""

CSV_LOAD_REPORT = f"""{PARSED_LINES}
SELECT file_name, count(*) AS total_lines, count(*) FILTER (fate = 'skipped') AS skipped_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines, count(*) FILTER (fate = 'mistyped') AS mistyped_lines,
    count(*) FILTER (fate = 'loaded') AS loaded_lines
FROM lines GROUP BY file_name
"""

CUSTOMER_COUNT = f"SELECT count(*) AS total_customers, {len(COLUMNS)}::BIGINT AS column_count FROM subscribers"

TABLE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS LAST" for name in COLUMNS)}) AS row_no,
    count(*) OVER () AS total_customers, {len(COLUMNS)}::BIGINT AS column_count, *
FROM subscribers QUALIFY row_no <= 5
"""

NULL_AUDIT = f"""{_SUBSCRIBERS}
SELECT count(*) - count(customer_id) AS null_customer_id, count(*) - count(gender) AS null_gender,
    count(*) - count(partner) AS null_partner, count(*) - count(dependents) AS null_dependents,
    count(*) - count(tenure) AS null_tenure, count(*) - count(monthly_charges) AS null_monthly_charges,
    count(*) - count(total_charges) AS null_total_charges, count(*) - count(churn) AS null_churn,
    count(*) - count(total_charges_num) AS null_total_charges_num
FROM split
"""

KEY_AUDIT = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT subscribers) AS versions,
    count(*) FILTER (churn = 'Yes') NOT IN (0, count(*)) AS label_conflict,
    CASE WHEN customer_id IS NULL THEN 'missing id' WHEN versions = 1 THEN 'repeated row'
         ELSE 'differing rows' END AS issue
FROM subscribers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
"""

CLASS_DISTRIBUTION = f"""
SELECT row_number() OVER (ORDER BY churn DESC NULLS LAST) AS row_no, churn, count(*) AS count,
    {round_half_up(percent("count(*)", "sum(count(*)) OVER ()"))} AS percentage
FROM subscribers GROUP BY churn
"""

RATE_BY_GENDER = _churn_rate_by_sql("gender")

RATE_BY_SENIOR = f"""
SELECT row_no, senior_citizen, if(senior_citizen = 1, 'senior (65+)', 'not senior') AS age_group,
    total, churned, churn_rate_pct
FROM ({_churn_rate_by_sql("senior_citizen")})
"""

RATE_BY_DEPENDENTS = (
    f"SELECT * EXCLUDE (churned) FROM ({_churn_rate_by_sql('dependents')})"
)

RATE_BY_CONTRACT = _churn_rate_by_sql("contract")

RATE_BY_INTERNET_SERVICE = (
    f"SELECT * EXCLUDE (churned) FROM ({_churn_rate_by_sql('internet_service')})"
)

RATE_BY_TENURE_BAND = f"""
SELECT row_number() OVER (ORDER BY tenure_group) AS row_no, * EXCLUDE (churned)
FROM (SELECT {_TENURE_GROUP} AS tenure_group, {CHURN_COUNTS} FROM subscribers GROUP BY tenure_group)
"""

RATE_ALL_SEGMENTS = f"""
SELECT name AS feature, value AS segment, {CHURN_COUNTS},
    {round_half_up(percent("count(*)", "sum(count(*)) OVER (PARTITION BY name)"))} AS share_pct
FROM ({unpivot_columns("subscribers", CATEGORICAL_FEATURES, "VARCHAR", keep="churn")}) GROUP BY name, value
"""

RISKIEST_SEGMENTS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS position FROM subscribers),
traits AS (SELECT * FROM ({unpivot_columns("numbered", CATEGORICAL_FEATURES, "VARCHAR", keep="position, churn")}) WHERE value IS NOT NULL),
segments AS (
    SELECT a.name AS feature_a, a.value AS value_a, b.name AS feature_b, b.value AS value_b, count(*) AS total,
        count(*) FILTER (a.churn = 'Yes') AS churned, {percent("churned", "total")} AS churn_rate_pct
    FROM traits AS a JOIN traits AS b ON a.position = b.position AND a.name < b.name
    GROUP BY a.name, a.value, b.name, b.value HAVING 100 * total >= (SELECT count(*) FROM subscribers)
)
SELECT row_number() OVER (ORDER BY churn_rate_pct DESC, total DESC, feature_a, value_a, feature_b, value_b) AS row_no, *
FROM segments QUALIFY row_no <= 30
"""

FEATURE_AUC = f"""{_SUBSCRIBERS},
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS place
    FROM ({unpivot_columns("split", NUMERIC_FEATURES, keep="churn_label")}) WHERE value IS NOT NULL
)
SELECT name AS feature, sum(churn_label)::BIGINT AS churners, sum(1 - churn_label)::BIGINT AS stayers,
    {_roc_auc("place")} AS roc_auc
FROM ranked GROUP BY name
"""

FEATURE_ENCODING = f"""{_SUBSCRIBERS},
learned AS (
    SELECT {", ".join(f"avg({name}) AS {name}" for name in NUMERIC_FEATURES)},
        {", ".join(f"list(DISTINCT {name} ORDER BY {name} NULLS FIRST) AS {name}" for name in STRING_FEATURES)}
    FROM split WHERE is_train
)
SELECT customer_id, churn_label, is_train, flatten([
    [{", ".join(f"coalesce(split.{name}, learned.{name}, 0)::DOUBLE" for name in NUMERIC_FEATURES)}],
    {", ".join(map(_one_hot, STRING_FEATURES))}
]) AS features
FROM split, learned
"""

CLASS_WEIGHTS = f"""{_SUBSCRIBERS}
SELECT churn_label, count(*) AS train_rows, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
FROM split WHERE is_train GROUP BY churn_label
"""

BASELINE_EVALUATION = f"""{_SUBSCRIBERS},
weighed AS (
    SELECT churn_label, is_train,
        count(*) FILTER (is_train AND churn_label = 1) OVER segment
            * count(*) FILTER (is_train AND churn_label = 0) OVER () AS leaving,
        count(*) FILTER (is_train AND churn_label = 0) OVER segment
            * count(*) FILTER (is_train AND churn_label = 1) OVER () AS staying
    FROM split WINDOW segment AS (PARTITION BY contract, internet_service, {_TENURE_GROUP})
), scored AS (
    SELECT churn_label, coalesce(leaving / nullif(leaving + staying, 0), 0.5) AS score FROM weighed WHERE NOT is_train
), ranked AS (
    SELECT churn_label, (score >= 0.5)::INT AS flagged,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
    FROM scored
)
SELECT count(*) AS test_rows, {round_half_up(_roc_auc("place"), 4)} AS roc_auc,
    {round_half_up("count(*) FILTER (flagged = churn_label) / nullif(count(*), 0)", 4)} AS accuracy,
    {round_half_up("sum(flagged * churn_label) / nullif(sum(flagged), 0)", 4)} AS precision,
    {round_half_up("sum(flagged * churn_label) / nullif(sum(churn_label), 0)", 4)} AS recall,
    {round_half_up("2 * nullif(sum(flagged * churn_label), 0) / sum(flagged + churn_label)", 4)} AS f1_score
FROM ranked
"""
