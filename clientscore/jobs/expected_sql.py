"""DuckDB SQL stating the expected result of each query, over the tables as views of their names.

These are independent, set-based restatements of the job's rules, used to test the Spark
implementation. Building blocks are shared CTE texts; each query's SQL is a top-level constant
named for what it computes.
"""

from __future__ import annotations

# --- shared building blocks ------------------------------------------------------------------

# One row per message position, each payload classified: reason NULL means accepted.
MESSAGES_CTE = r"""
msgs AS (
    SELECT seq, any_value(value) AS value, any_value(published_at) AS published_at,
           any_value(partition_id) AS partition_id, any_value(log_offset) AS log_offset
    FROM notifications GROUP BY seq
),
decoded AS (
    SELECT *, try(decode(value)) AS txt,
        CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value))) THEN try(decode(value)) END AS jtxt
    FROM msgs
),
typed AS (
    SELECT *, json_type(jtxt) AS top_type,
        json_type(CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END, '$.id') AS id_type,
        json_type(CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END, '$.client_id') AS client_type
    FROM decoded
),
classified AS (
    SELECT seq, value, published_at, partition_id, log_offset, txt,
        CASE
            WHEN value IS NULL OR regexp_full_match(coalesce(txt, 'x'), '[ \t\r\n]*') THEN 'empty'
            WHEN top_type IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN id_type = 'BIGINT'
              OR (id_type = 'UBIGINT' AND try_cast(json_extract_string(jtxt, '$.id') AS BIGINT) IS NOT NULL) THEN NULL
            ELSE 'bad_id'
        END AS reason,
        CASE WHEN id_type IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(jtxt, '$.id') AS BIGINT) END AS id,
        CASE WHEN client_type IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(jtxt, '$.client_id') AS BIGINT) END AS client_id
    FROM typed
),
requests AS (SELECT seq, id, client_id, published_at FROM classified WHERE reason IS NULL)
"""

# Requests admitted by the lifetime quota of 5000 per client (NULL client is one client).
ADMITTED_CTE = r"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY seq) AS rk FROM requests
),
admitted AS (SELECT seq, id, client_id FROM ranked WHERE rk <= 5000)
"""

# Every record with its features read with NULL as 0, and the reason it is invalid.
FEATURES_CTE = r"""
rd AS (
    SELECT id, client_id, created_at, risk_propensity AS stored_risk,
        coalesce(age, 0) AS age, coalesce(gender, 0) AS gender, coalesce(family_members, 0) AS family_members,
        coalesce(financial_education, 0)::FLOAT AS financial_education,
        coalesce(income, 0)::FLOAT AS income, coalesce(wealth, 0)::FLOAT AS wealth,
        coalesce(income_investment, 0) AS income_investment,
        coalesce(accumulation_investment, 0) AS accumulation_investment
    FROM needs
),
featured AS (
    SELECT *,
        CASE WHEN isnan(wealth) OR wealth <= 0 THEN 'bad_wealth'
             WHEN isnan(income) OR income < 0 THEN 'negative_income' END AS reason,
        CASE WHEN income >= 0 THEN ((pow(income::DOUBLE, 0.3026418664067109) - 1) / 0.3026418664067109)::FLOAT END AS income_bc,
        CASE WHEN wealth >= 0 THEN ((pow(wealth::DOUBLE, 0.1336735055366279) - 1) / 0.1336735055366279)::FLOAT END AS wealth_bc,
        CASE WHEN wealth > 0 THEN (financial_education::DOUBLE * ln(wealth::DOUBLE))::FLOAT END AS financial_status
    FROM rd
),
valid AS (SELECT * FROM featured WHERE reason IS NULL)
"""

# Network scores of valid records: scaled inputs, then layers 1..3 of model_weights.
SCORES_CTE = r"""
x AS (
    SELECT v.id, s.feature_index AS src,
        (CASE s.feature_index
            WHEN 0 THEN v.age::FLOAT WHEN 1 THEN v.gender::FLOAT WHEN 2 THEN v.family_members::FLOAT
            WHEN 3 THEN v.financial_education WHEN 4 THEN v.income_bc WHEN 5 THEN v.wealth_bc
            WHEN 6 THEN v.income_investment::FLOAT WHEN 7 THEN v.accumulation_investment::FLOAT
            ELSE v.financial_status END::DOUBLE - s.mean) / s.scale AS a
    FROM valid v CROSS JOIN scaler_stats s
),
w AS (SELECT DISTINCT layer, unit, source, weight, activation FROM model_weights),
h1 AS (
    SELECT x.id, w.unit, any_value(w.activation) AS act,
           sum(w.weight * x.a) + any_value(b.weight) AS z
    FROM x JOIN w ON w.layer = 1 AND w.source = x.src
    JOIN w b ON b.layer = 1 AND b.unit = w.unit AND b.source = -1
    GROUP BY x.id, w.unit
),
a1 AS (SELECT id, unit AS src, CASE act WHEN 'relu' THEN greatest(z, 0) WHEN 'sigmoid' THEN 1 / (1 + exp(-z))
        WHEN 'tanh' THEN tanh(z) ELSE z END AS a FROM h1),
h2 AS (
    SELECT x.id, w.unit, any_value(w.activation) AS act,
           sum(w.weight * x.a) + any_value(b.weight) AS z
    FROM a1 x JOIN w ON w.layer = 2 AND w.source = x.src
    JOIN w b ON b.layer = 2 AND b.unit = w.unit AND b.source = -1
    GROUP BY x.id, w.unit
),
a2 AS (SELECT id, unit AS src, CASE act WHEN 'relu' THEN greatest(z, 0) WHEN 'sigmoid' THEN 1 / (1 + exp(-z))
        WHEN 'tanh' THEN tanh(z) ELSE z END AS a FROM h2),
h3 AS (
    SELECT x.id, w.unit, any_value(w.activation) AS act,
           sum(w.weight * x.a) + any_value(b.weight) AS z
    FROM a2 x JOIN w ON w.layer = 3 AND w.source = x.src
    JOIN w b ON b.layer = 3 AND b.unit = w.unit AND b.source = -1
    GROUP BY x.id, w.unit
),
scores AS (
    SELECT v.id, v.client_id, v.income_investment, v.accumulation_investment, v.financial_status, v.stored_risk,
        (CASE h.act WHEN 'relu' THEN greatest(h.z, 0) WHEN 'sigmoid' THEN 1 / (1 + exp(-h.z))
              WHEN 'tanh' THEN tanh(h.z) ELSE h.z END)::FLOAT AS risk_propensity
    FROM h3 h JOIN valid v USING (id) WHERE h.unit = 0
)
"""

# Number of catalogue products matching each scored row of `scores`.
COUNTS_CTE = r"""
counts AS (
    SELECT s.id, count(p.product_id) AS n_products
    FROM scores s LEFT JOIN products p
      ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
     AND NOT isnan(p.risk) AND p.risk <= s.risk_propensity
    GROUP BY s.id
)
"""

# Current score per id of the write-back log.
LATEST_CTE = r"""
latest AS (
    SELECT id, risk_propensity, financial_status, batch_id, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, scored_at DESC,
               risk_propensity DESC, financial_status DESC NULLS LAST) AS rk
        FROM (SELECT DISTINCT * FROM score_log WHERE risk_propensity IS NOT NULL AND NOT isnan(risk_propensity))
    ) WHERE rk = 1
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# --- the topic dump --------------------------------------------------------------------------

PARSE_NOTIFICATIONS_SQL = _with(MESSAGES_CTE) + "SELECT seq, id, client_id FROM requests"

QUARANTINE_BAD_MESSAGES_SQL = _with(MESSAGES_CTE) + (
    "SELECT seq, reason, value FROM classified WHERE reason IS NOT NULL"
)

DEDUPE_NOTIFICATIONS_SQL = (
    "SELECT seq, any_value(msg_key) AS msg_key, any_value(value) AS value, any_value(topic) AS topic, "
    "any_value(partition_id) AS partition_id, any_value(log_offset) AS log_offset, "
    "any_value(published_at) AS published_at FROM notifications GROUP BY seq"
)

REPEATED_REQUESTS_SQL = _with(MESSAGES_CTE) + """
SELECT id, count(*) AS n_messages, count(DISTINCT coalesce(client_id::VARCHAR, 'null')) AS n_clients,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM requests GROUP BY id HAVING count(*) >= 2
"""

REQUESTS_PER_MINUTE_SQL = _with(MESSAGES_CTE) + """
SELECT date_trunc('minute', published_at) AS minute, count(*) AS n_messages, count(DISTINCT client_id) AS n_clients
FROM requests GROUP BY 1
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT partition_id, log_offset FROM notifications),
n AS (SELECT partition_id, log_offset, lead(log_offset) OVER (PARTITION BY partition_id ORDER BY log_offset) AS nxt FROM p)
SELECT partition_id, log_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - log_offset - 1 AS missing
FROM n WHERE nxt > log_offset + 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT seq, any_value(partition_id) AS partition_id, any_value(log_offset) AS log_offset,
                  any_value(published_at) AS published_at FROM notifications GROUP BY seq),
r AS (SELECT *, max(published_at) OVER (PARTITION BY partition_id ORDER BY log_offset
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT seq, partition_id, log_offset, (epoch_us(prior_max) - epoch_us(published_at)) / 1e6 AS lag_s
FROM r WHERE epoch_us(published_at) < epoch_us(prior_max) - 60000000
"""

# --- quota -----------------------------------------------------------------------------------

QUOTA_ADMIT_SQL = _with(MESSAGES_CTE, ADMITTED_CTE) + "SELECT seq, id, client_id FROM admitted"

CLIENT_REQUEST_COUNTS_SQL = _with(MESSAGES_CTE) + """
SELECT client_id, count(*) AS received, least(count(*), 5000) AS admitted FROM requests GROUP BY client_id
"""

QUOTA_STATE_UPDATE_SQL = _with(MESSAGES_CTE) + """
, rec AS (SELECT client_id, count(*) AS received FROM requests GROUP BY client_id),
pri AS (SELECT client_id, max(admitted)::BIGINT AS prior FROM quota_state GROUP BY client_id),
j AS (SELECT coalesce(rec.client_id, pri.client_id) AS client_id, coalesce(pri.prior, 0) AS prior,
             coalesce(rec.received, 0) AS received
      FROM rec FULL OUTER JOIN pri ON rec.client_id IS NOT DISTINCT FROM pri.client_id)
SELECT client_id, prior, received, least(received, greatest(0, 5000 - prior))::BIGINT AS admitted_now,
       (prior + least(received, greatest(0, 5000 - prior)))::BIGINT AS admitted
FROM j
"""

# --- records and features --------------------------------------------------------------------

SCAN_NEEDS_SQL = """
SELECT id, coalesce(age, 0) AS age, coalesce(gender, 0) AS gender, coalesce(family_members, 0) AS family_members,
       coalesce(financial_education, 0)::FLOAT AS financial_education, coalesce(risk_propensity, 0)::FLOAT AS risk_propensity,
       coalesce(income, 0)::FLOAT AS income, coalesce(wealth, 0)::FLOAT AS wealth,
       coalesce(income_investment, 0) AS income_investment, coalesce(accumulation_investment, 0) AS accumulation_investment,
       coalesce(financial_status, 0)::FLOAT AS financial_status, coalesce(client_id, 0) AS client_id
FROM needs
"""

LOOKUP_NEEDS_SQL = _with(MESSAGES_CTE, ADMITTED_CTE) + (
    "SELECT * FROM needs WHERE id IN (SELECT id FROM admitted)"
)

PREPARE_FEATURES_SQL = _with(FEATURES_CTE) + """
SELECT id, age, gender, family_members, financial_education, income_bc, wealth_bc,
       income_investment, accumulation_investment, financial_status
FROM valid
"""

REJECT_INVALID_RECORDS_SQL = _with(FEATURES_CTE) + "SELECT id, reason FROM featured WHERE reason IS NOT NULL"

NEEDS_NULL_REPORT_SQL = """
SELECT column_name, n_rows, n_null FROM (
    SELECT count(*) AS n_rows,
        count(*) - count(age) AS age, count(*) - count(gender) AS gender,
        count(*) - count(family_members) AS family_members, count(*) - count(financial_education) AS financial_education,
        count(*) - count(risk_propensity) AS risk_propensity, count(*) - count(income) AS income,
        count(*) - count(wealth) AS wealth, count(*) - count(income_investment) AS income_investment,
        count(*) - count(accumulation_investment) AS accumulation_investment,
        count(*) - count(financial_status) AS financial_status, count(*) - count(client_id) AS client_id
    FROM needs
) UNPIVOT (n_null FOR column_name IN (age, gender, family_members, financial_education, risk_propensity, income,
    wealth, income_investment, accumulation_investment, financial_status, client_id))
"""

# --- scores and products ---------------------------------------------------------------------

SCORE_RISK_SQL = _with(FEATURES_CTE, SCORES_CTE) + """
SELECT id, risk_propensity, income_investment, accumulation_investment, financial_status FROM scores
"""

RECOMMENDATION_COUNTS_SQL = _with(FEATURES_CTE, SCORES_CTE, COUNTS_CTE) + "SELECT id, n_products FROM counts"

RESCORE_ALL_RECORDS_SQL = _with(FEATURES_CTE, SCORES_CTE, COUNTS_CTE) + """
SELECT s.id, s.client_id, s.risk_propensity, s.financial_status, c.n_products FROM scores s JOIN counts c USING (id)
"""

SCORE_HISTOGRAM_SQL = _with(FEATURES_CTE, SCORES_CTE) + """
, b AS (SELECT least(greatest(floor(risk_propensity::DOUBLE * 10), 0), 9)::INT AS band FROM scores)
SELECT r.band::INT AS band, r.band / 10 AS lower, count(b.band) AS n
FROM range(10) r(band) LEFT JOIN b ON b.band = r.band GROUP BY r.band
"""

CATEGORY_PAIR_SUMMARY_SQL = _with(FEATURES_CTE, SCORES_CTE) + """
SELECT income_investment, accumulation_investment, count(*) AS n, avg(risk_propensity::DOUBLE) AS mean_risk,
       min(risk_propensity) AS min_risk, max(risk_propensity) AS max_risk
FROM scores GROUP BY 1, 2
"""

SCORE_CHANGES_SQL = _with(FEATURES_CTE, SCORES_CTE) + """
SELECT id, stored_risk AS stored, risk_propensity AS fresh, risk_propensity::DOUBLE - stored_risk::DOUBLE AS delta
FROM scores WHERE stored_risk IS NOT NULL
"""

SCORE_REQUESTS_BATCH_SQL = _with(MESSAGES_CTE, ADMITTED_CTE, FEATURES_CTE) + """
, valid_admitted AS (SELECT * FROM valid WHERE id IN (SELECT id FROM admitted)),
""" + SCORES_CTE.strip().replace("FROM valid v CROSS JOIN", "FROM valid_admitted v CROSS JOIN").replace(
    "FROM h3 h JOIN valid v USING (id)", "FROM h3 h JOIN valid_admitted v USING (id)"
) + ",\n" + COUNTS_CTE.strip() + """
SELECT s.id, s.client_id, s.risk_propensity, s.financial_status, c.n_products FROM scores s JOIN counts c USING (id)
"""

PRODUCT_CATALOGUE_ISSUES_SQL = """
SELECT product_id, 'null_risk' AS issue FROM products WHERE risk IS NULL OR isnan(risk)
UNION ALL SELECT product_id, 'risk_out_of_range' FROM products WHERE NOT isnan(risk) AND (risk < 0 OR risk > 1)
UNION ALL SELECT product_id, 'null_income' FROM products WHERE income IS NULL
UNION ALL SELECT product_id, 'null_accumulation' FROM products WHERE accumulation IS NULL
UNION ALL SELECT product_id, 'bad_category' FROM products WHERE income NOT IN (0, 1) OR accumulation NOT IN (0, 1)
"""

# --- write-back log --------------------------------------------------------------------------

LATEST_SCORES_SQL = _with(LATEST_CTE) + "SELECT * FROM latest"

WRITE_BACK_SCORES_SQL = _with(LATEST_CTE) + """
SELECT n.id, n.age, n.gender, n.family_members, n.financial_education,
       CASE WHEN l.id IS NULL THEN n.risk_propensity ELSE l.risk_propensity END AS risk_propensity,
       n.income, n.wealth, n.income_investment, n.accumulation_investment,
       CASE WHEN l.id IS NULL THEN n.financial_status ELSE l.financial_status END AS financial_status,
       n.client_id, n.created_at
FROM needs n LEFT JOIN latest l USING (id)
"""

UNSCORED_RECORDS_SQL = _with(LATEST_CTE) + """
SELECT id, client_id, created_at FROM needs WHERE risk_propensity IS NULL AND id NOT IN (SELECT id FROM latest)
"""

# --- stream progress log ---------------------------------------------------------------------

RUN_SUMMARY_SQL = """
SELECT run_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches,
       count(*) AS attempts, count(*) - count(ended_at) AS failed,
       count(DISTINCT CASE WHEN ended_at IS NOT NULL AND input_rows = 0 THEN batch_id END) AS empty,
       min(started_at) AS started_at, max(ended_at) AS ended_at
FROM batch_runs GROUP BY run_id
"""

BATCH_ROW_COUNTS_SQL = """
SELECT batch_id, attempts, completed, run_id, input_rows, CASE WHEN completed THEN output_rows END AS output_rows FROM (
    SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS attempts,
           bool_or(ended_at IS NOT NULL) OVER (PARTITION BY batch_id) AS completed,
           run_id, input_rows, output_rows,
           row_number() OVER (PARTITION BY batch_id ORDER BY (ended_at IS NOT NULL) DESC, ended_at DESC NULLS LAST,
                              progress_id DESC) AS rk
    FROM batch_runs
) WHERE rk = 1
"""

BATCH_THROUGHPUT_SQL = """
WITH c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY ended_at DESC, progress_id DESC) AS rk
        FROM batch_runs WHERE ended_at IS NOT NULL
    ) WHERE rk = 1
),
s AS (
    SELECT run_id, min(batch_id) FILTER (WHERE output_rows > 0) AS first_batch FROM c GROUP BY run_id
),
t AS (
    SELECT c.*, (SELECT started_at FROM c c2 WHERE c2.run_id = c.run_id AND c2.batch_id = s.first_batch) AS start_at
    FROM c JOIN s USING (run_id) WHERE s.first_batch IS NOT NULL AND c.batch_id >= s.first_batch
)
SELECT run_id, batch_id, output_rows AS rows,
       sum(coalesce(output_rows, 0)) OVER (PARTITION BY run_id ORDER BY batch_id)::BIGINT AS total_rows,
       (epoch_us(ended_at) - epoch_us(start_at)) / 1e6 AS elapsed_s,
       CASE WHEN (epoch_us(ended_at) - epoch_us(start_at)) > 0
            THEN sum(coalesce(output_rows, 0)) OVER (PARTITION BY run_id ORDER BY batch_id)
                 / ((epoch_us(ended_at) - epoch_us(start_at)) / 1e6) END AS rows_per_s,
       sum(coalesce(output_rows, 0)) OVER (PARTITION BY run_id ORDER BY batch_id) >= 5000 AS reported
FROM t
"""

# --- misc requests ---------------------------------------------------------------------------

UNKNOWN_RECORD_REQUESTS_SQL = _with(MESSAGES_CTE) + (
    "SELECT seq, id, client_id FROM requests WHERE id NOT IN (SELECT id FROM needs)"
)

CLIENT_MISMATCH_REQUESTS_SQL = _with(MESSAGES_CTE) + """
SELECT r.seq, r.id, r.client_id AS message_client_id, n.client_id AS record_client_id
FROM requests r JOIN needs n USING (id) WHERE r.client_id IS DISTINCT FROM n.client_id
"""

ANNOUNCE_MISSED_RECORDS_SQL = _with(MESSAGES_CTE) + """
SELECT id, client_id, created_at FROM needs WHERE id NOT IN (SELECT id FROM requests)
"""

EXPECTED_SQL = {
    "parse_notifications": PARSE_NOTIFICATIONS_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "dedupe_notifications": DEDUPE_NOTIFICATIONS_SQL,
    "repeated_requests": REPEATED_REQUESTS_SQL,
    "requests_per_minute": REQUESTS_PER_MINUTE_SQL,
    "requests_per_minute_stream": REQUESTS_PER_MINUTE_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "late_messages": LATE_MESSAGES_SQL,
    "quota_admit": QUOTA_ADMIT_SQL,
    "quota_admit_stream": QUOTA_ADMIT_SQL,
    "client_request_counts": CLIENT_REQUEST_COUNTS_SQL,
    "quota_state_update": QUOTA_STATE_UPDATE_SQL,
    "scan_needs": SCAN_NEEDS_SQL,
    "lookup_needs": LOOKUP_NEEDS_SQL,
    "prepare_features": PREPARE_FEATURES_SQL,
    "reject_invalid_records": REJECT_INVALID_RECORDS_SQL,
    "needs_null_report": NEEDS_NULL_REPORT_SQL,
    "score_risk": SCORE_RISK_SQL,
    "recommendation_counts": RECOMMENDATION_COUNTS_SQL,
    "rescore_all_records": RESCORE_ALL_RECORDS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "category_pair_summary": CATEGORY_PAIR_SUMMARY_SQL,
    "score_changes": SCORE_CHANGES_SQL,
    "score_requests_batch": SCORE_REQUESTS_BATCH_SQL,
    "score_requests_stream": SCORE_REQUESTS_BATCH_SQL,
    "product_catalogue_issues": PRODUCT_CATALOGUE_ISSUES_SQL,
    "latest_scores": LATEST_SCORES_SQL,
    "write_back_scores": WRITE_BACK_SCORES_SQL,
    "write_back_stream": WRITE_BACK_SCORES_SQL,
    "unscored_records": UNSCORED_RECORDS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "batch_row_counts": BATCH_ROW_COUNTS_SQL,
    "batch_throughput": BATCH_THROUGHPUT_SQL,
    "unknown_record_requests": UNKNOWN_RECORD_REQUESTS_SQL,
    "client_mismatch_requests": CLIENT_MISMATCH_REQUESTS_SQL,
    "announce_missed_records": ANNOUNCE_MISSED_RECORDS_SQL,
}

# --- further restatements --------------------------------------------------------------------

BOXCOX_FEATURES_SQL = """
SELECT id,
    CASE WHEN coalesce(income, 0) >= 0 THEN ((pow(coalesce(income, 0)::DOUBLE, 0.3026418664067109) - 1) / 0.3026418664067109)::FLOAT END AS income_bc,
    CASE WHEN coalesce(wealth, 0) >= 0 THEN ((pow(coalesce(wealth, 0)::DOUBLE, 0.1336735055366279) - 1) / 0.1336735055366279)::FLOAT END AS wealth_bc
FROM needs
"""

FINANCIAL_STATUS_FEATURE_SQL = """
SELECT id, CASE WHEN coalesce(wealth, 0) > 0
    THEN (coalesce(financial_education, 0)::DOUBLE * ln(coalesce(wealth, 0)::DOUBLE))::FLOAT END AS financial_status
FROM needs
"""

FEATURE_VECTORS_SQL = _with(FEATURES_CTE) + """
SELECT id, [age::FLOAT, gender::FLOAT, family_members::FLOAT, financial_education, income_bc, wealth_bc,
            income_investment::FLOAT, accumulation_investment::FLOAT, financial_status] AS features
FROM valid
"""

SCALE_FEATURES_SQL = _with(FEATURES_CTE) + """
, s AS (SELECT list(mean ORDER BY feature_index) AS m, list(scale ORDER BY feature_index) AS sc FROM scaler_stats)
SELECT id, [(age::FLOAT::DOUBLE - m[1]) / sc[1], (gender::FLOAT::DOUBLE - m[2]) / sc[2],
            (family_members::FLOAT::DOUBLE - m[3]) / sc[3], (financial_education::DOUBLE - m[4]) / sc[4],
            (income_bc::DOUBLE - m[5]) / sc[5], (wealth_bc::DOUBLE - m[6]) / sc[6],
            (income_investment::FLOAT::DOUBLE - m[7]) / sc[7], (accumulation_investment::FLOAT::DOUBLE - m[8]) / sc[8],
            (financial_status::DOUBLE - m[9]) / sc[9]] AS scaled
FROM valid, s
"""

FEATURE_DRIFT_SQL = _with(FEATURES_CTE) + """
, x AS (
    SELECT i AS feature_index, CASE i WHEN 0 THEN age::FLOAT WHEN 1 THEN gender::FLOAT WHEN 2 THEN family_members::FLOAT
        WHEN 3 THEN financial_education WHEN 4 THEN income_bc WHEN 5 THEN wealth_bc WHEN 6 THEN income_investment::FLOAT
        WHEN 7 THEN accumulation_investment::FLOAT ELSE financial_status END::DOUBLE AS v
    FROM valid, range(9) r(i)
),
m AS (SELECT feature_index::INT AS feature_index, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS stddev FROM x GROUP BY 1)
SELECT m.feature_index, s.feature, m.n, m.mean, m.stddev, (m.mean - s.mean) / s.scale AS mean_shift,
       m.stddev / s.scale AS scale_ratio
FROM m LEFT JOIN scaler_stats s USING (feature_index)
"""

FIT_SCALER_STATS_SQL = _with(FEATURES_CTE) + """
, x AS (
    SELECT i AS feature_index, CASE i WHEN 0 THEN age::FLOAT WHEN 1 THEN gender::FLOAT WHEN 2 THEN family_members::FLOAT
        WHEN 3 THEN financial_education WHEN 4 THEN income_bc WHEN 5 THEN wealth_bc WHEN 6 THEN income_investment::FLOAT
        WHEN 7 THEN accumulation_investment::FLOAT ELSE financial_status END::DOUBLE AS v
    FROM valid, range(9) r(i)
)
SELECT feature_index::INT AS feature_index,
       ['age', 'gender', 'family_members', 'financial_education', 'income', 'wealth', 'income_investment',
        'accumulation_investment', 'financial_status'][feature_index + 1] AS feature,
       avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM x GROUP BY feature_index
"""

VALIDATE_SCALER_SQL = """
WITH e AS (SELECT i::INT AS feature_index FROM range(9) r(i)),
g AS (SELECT feature_index, count(*) AS n, any_value(mean) AS mean, any_value(scale) AS scale FROM scaler_stats GROUP BY 1),
j AS (SELECT coalesce(e.feature_index, g.feature_index) AS feature_index, g.n, g.mean, g.scale
      FROM e FULL OUTER JOIN g ON e.feature_index = g.feature_index),
p AS (SELECT feature_index,
        CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicate'
             WHEN feature_index < 0 OR feature_index > 8 THEN 'unexpected_index'
             WHEN mean IS NULL OR NOT isfinite(mean) THEN 'bad_mean'
             WHEN scale IS NULL OR NOT isfinite(scale) OR scale <= 0 THEN 'bad_scale' END AS problem FROM j)
SELECT feature_index, problem IS NULL AS ok, problem FROM p
"""

VALIDATE_MODEL_SQL = """
WITH w AS (SELECT * FROM model_weights),
l AS (SELECT layer, count(DISTINCT unit) AS units, min(unit) AS min_unit, max(unit) AS max_unit,
             CASE WHEN count(DISTINCT activation) = 1 THEN any_value(activation) END AS activation,
             bool_and(isfinite(weight)) AS finite
      FROM w GROUP BY layer),
c AS (SELECT *, CASE WHEN layer = 1 THEN 9 ELSE lag(units) OVER (ORDER BY layer) END AS fan_in,
             row_number() OVER (ORDER BY layer) AS pos, count(*) OVER () AS n_layers FROM l),
u AS (SELECT w.layer, w.unit, count(*) AS n, count(DISTINCT source) AS ns, min(source) AS lo, max(source) AS hi
      FROM w GROUP BY 1, 2),
uo AS (SELECT u.layer, bool_and(n = c.fan_in + 1 AND ns = c.fan_in + 1 AND lo = -1 AND hi = c.fan_in - 1) AS units_ok
       FROM u JOIN c USING (layer) GROUP BY u.layer)
SELECT c.layer, c.fan_in::INT AS fan_in, c.units::INT AS units, c.activation,
       coalesce((SELECT bool_and(layer = pos) FROM c) AND c.min_unit = 0 AND c.max_unit = c.units - 1 AND uo.units_ok
                AND c.activation IN ('relu', 'sigmoid', 'tanh', 'linear') AND c.finite
                AND (c.layer <> c.n_layers OR c.units = 1), false) AS ok
FROM c LEFT JOIN uo USING (layer)
"""

BUSIEST_CLIENTS_SQL = _with(MESSAGES_CTE) + """
SELECT row_number() OVER (ORDER BY received DESC, client_id)::INT AS rank, client_id, received, admitted FROM (
    SELECT client_id, count(*) AS received, least(count(*), 5000) AS admitted FROM requests
    WHERE client_id IS NOT NULL GROUP BY client_id ORDER BY received DESC, client_id LIMIT 100
)
"""

QUOTA_EXHAUSTED_CLIENTS_SQL = _with(MESSAGES_CTE) + """
, rec AS (SELECT client_id, count(*) AS received FROM requests GROUP BY client_id),
pri AS (SELECT client_id, max(admitted)::BIGINT AS prior FROM quota_state GROUP BY client_id),
st AS (SELECT coalesce(rec.client_id, pri.client_id) AS client_id, coalesce(pri.prior, 0) AS prior,
              coalesce(rec.received, 0) AS received
       FROM rec FULL OUTER JOIN pri ON rec.client_id IS NOT DISTINCT FROM pri.client_id),
st2 AS (SELECT *, least(received, greatest(0, 5000 - prior)) AS admitted_now FROM st),
rk AS (SELECT r.*, row_number() OVER (PARTITION BY client_id ORDER BY seq) AS k FROM requests r)
SELECT s.client_id, s.received - s.admitted_now AS refused,
       (SELECT max(seq) FROM rk WHERE rk.client_id IS NOT DISTINCT FROM s.client_id AND rk.k <= s.admitted_now) AS last_admitted_seq,
       (SELECT min(seq) FROM rk WHERE rk.client_id IS NOT DISTINCT FROM s.client_id AND rk.k > s.admitted_now) AS first_refused_seq
FROM st2 s WHERE s.prior + s.admitted_now >= 5000
"""

CLIENT_LATEST_SCORE_SQL = _with(LATEST_CTE) + """
SELECT client_id, id, risk_propensity, scored_at FROM (
    SELECT n.client_id, l.id, l.risk_propensity, l.scored_at,
           row_number() OVER (PARTITION BY n.client_id ORDER BY l.batch_id DESC, l.scored_at DESC, l.id DESC) AS rk
    FROM latest l JOIN needs n USING (id) WHERE n.client_id IS NOT NULL
) WHERE rk = 1
"""

SCORING_LATENCY_DAILY_SQL = """
WITH f AS (SELECT id, min(scored_at) AS first_scored FROM score_log GROUP BY id),
l AS (SELECT (n.created_at AT TIME ZONE 'UTC')::DATE AS day,
             (epoch_us(f.first_scored) - epoch_us(n.created_at)) / 1e6 AS latency_s
      FROM f JOIN needs n USING (id))
SELECT day, count(*) AS n, quantile_disc(latency_s, 0.5) AS p50_s, quantile_disc(latency_s, 0.95) AS p95_s,
       max(latency_s) AS max_s
FROM l GROUP BY day
"""

DAILY_SCORE_SUMMARY_SQL = _with(FEATURES_CTE, SCORES_CTE, COUNTS_CTE) + """
SELECT (v.created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, avg(s.risk_propensity::DOUBLE) AS mean_risk,
       avg(c.n_products::DOUBLE) AS mean_products
FROM scores s JOIN counts c USING (id) JOIN valid v USING (id) GROUP BY 1
"""

REJECT_COUNTS_BY_REASON_SQL = _with(MESSAGES_CTE, FEATURES_CTE) + """
SELECT 'message' AS source, reason, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'record', reason, count(*) FROM featured WHERE reason IS NOT NULL GROUP BY reason
"""

ADMITTED_WITHOUT_SCORE_SQL = _with(MESSAGES_CTE, ADMITTED_CTE, FEATURES_CTE) + """
SELECT a.id, coalesce(f.reason, 'unknown_id') AS reason
FROM (SELECT DISTINCT id FROM admitted) a LEFT JOIN featured f USING (id)
WHERE f.id IS NULL OR f.reason IS NOT NULL
"""

RECOMMEND_FROM_STORED_SCORES_SQL = _with(LATEST_CTE) + """
SELECT l.id, count(p.product_id) AS n_products
FROM latest l JOIN needs n USING (id)
LEFT JOIN products p
  ON (p.income = coalesce(n.income_investment, 0) OR p.accumulation = coalesce(n.accumulation_investment, 0))
 AND NOT isnan(p.risk) AND p.risk <= l.risk_propensity
GROUP BY l.id
"""

RECOMMEND_PRODUCTS_SQL = _with(MESSAGES_CTE, ADMITTED_CTE, FEATURES_CTE) + """
, valid_admitted AS (SELECT * FROM valid WHERE id IN (SELECT id FROM admitted)),
""" + SCORES_CTE.strip().replace("FROM valid v CROSS JOIN", "FROM valid_admitted v CROSS JOIN").replace(
    "FROM h3 h JOIN valid v USING (id)", "FROM h3 h JOIN valid_admitted v USING (id)"
) + """
SELECT s.id, p.product_id FROM scores s JOIN products p
  ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
 AND NOT isnan(p.risk) AND p.risk <= s.risk_propensity
"""

PRODUCT_DEMAND_SQL = RECOMMEND_PRODUCTS_SQL.replace(
    "SELECT s.id, p.product_id FROM scores s JOIN products p",
    ", pairs AS (SELECT s.id, p.product_id FROM scores s JOIN products p",
) + """)
SELECT p.product_id, count(x.id) AS n_requests FROM products p LEFT JOIN pairs x USING (product_id) GROUP BY p.product_id
"""

CAPTURE_NEW_RECORDS_SQL = """
SELECT id, encode(client_id::VARCHAR) AS msg_key,
       encode(json_object('id', id, 'client_id', client_id)::VARCHAR) AS value
FROM needs
"""

EXPECTED_SQL.update({
    "boxcox_features": BOXCOX_FEATURES_SQL,
    "financial_status_feature": FINANCIAL_STATUS_FEATURE_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "fit_scaler_stats": FIT_SCALER_STATS_SQL,
    "validate_scaler": VALIDATE_SCALER_SQL,
    "validate_model": VALIDATE_MODEL_SQL,
    "busiest_clients": BUSIEST_CLIENTS_SQL,
    "quota_exhausted_clients": QUOTA_EXHAUSTED_CLIENTS_SQL,
    "client_latest_score": CLIENT_LATEST_SCORE_SQL,
    "scoring_latency_daily": SCORING_LATENCY_DAILY_SQL,
    "daily_score_summary": DAILY_SCORE_SUMMARY_SQL,
    "reject_counts_by_reason": REJECT_COUNTS_BY_REASON_SQL,
    "admitted_without_score": ADMITTED_WITHOUT_SCORE_SQL,
    "recommend_from_stored_scores": RECOMMEND_FROM_STORED_SCORES_SQL,
    "recommend_products": RECOMMEND_PRODUCTS_SQL,
    "product_demand": PRODUCT_DEMAND_SQL,
    "capture_new_records": CAPTURE_NEW_RECORDS_SQL,
})


# --- changed records, outcomes, shortlists ---------------------------------------------------

# The records after the newest change of each.
CURRENT_CTE = r"""
newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rk
                   FROM (SELECT DISTINCT * FROM needs_changes)) WHERE rk = 1
),
current_needs AS (
    SELECT * FROM needs WHERE id NOT IN (SELECT id FROM newest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, deleted, updated_at, rk) FROM newest WHERE NOT deleted
)
"""

SYNC_NEEDS_SQL = _with(CURRENT_CTE) + "SELECT * FROM current_needs"

RESCORE_CHANGED_RECORDS_SQL = _with(
    CURRENT_CTE, FEATURES_CTE.replace("FROM needs", "FROM current_needs WHERE id IN (SELECT id FROM newest)"), SCORES_CTE, COUNTS_CTE
) + "SELECT s.id, s.client_id, s.risk_propensity, s.financial_status, c.n_products FROM scores s JOIN counts c USING (id)"

SCORE_INTO_NEEDS_SQL = _with(MESSAGES_CTE, ADMITTED_CTE, FEATURES_CTE, SCORES_CTE) + """
SELECT n.* REPLACE (
    CASE WHEN s.id IS NULL THEN n.risk_propensity ELSE s.risk_propensity END AS risk_propensity,
    CASE WHEN s.id IS NULL THEN n.financial_status ELSE s.financial_status END AS financial_status)
FROM needs n LEFT JOIN (SELECT * FROM scores WHERE id IN (SELECT id FROM admitted)) s USING (id)
"""

REQUEST_OUTCOMES_SQL = _with(MESSAGES_CTE, ADMITTED_CTE, FEATURES_CTE) + """
SELECT c.seq, c.id_or_null AS id, c.client_or_null AS client_id,
    CASE WHEN c.reason IS NOT NULL THEN c.reason WHEN a.seq IS NULL THEN 'over_quota' WHEN f.id IS NULL THEN 'unknown_id'
         ELSE coalesce(f.reason, 'scored') END AS outcome
FROM (SELECT *, CASE WHEN reason IS NULL THEN id END AS id_or_null, CASE WHEN reason IS NULL THEN client_id END AS client_or_null FROM classified) c
LEFT JOIN admitted a USING (seq) LEFT JOIN featured f ON f.id = c.id_or_null
"""

CLIENT_PRODUCT_SHORTLIST_SQL = _with(FEATURES_CTE, SCORES_CTE) + """
SELECT client_id, rank::INTEGER AS rank, id, product_id, product_name, risk FROM (
    SELECT s.client_id, s.id, p.product_id, p.product_name, p.risk,
           row_number() OVER (PARTITION BY s.client_id ORDER BY p.risk DESC, p.product_id) AS rank
    FROM (SELECT s.*, row_number() OVER (PARTITION BY s.client_id ORDER BY v.created_at DESC, s.id DESC) AS rk
          FROM scores s JOIN valid v USING (id) WHERE s.client_id IS NOT NULL) s
    JOIN products p ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
        AND NOT isnan(p.risk) AND p.risk <= s.risk_propensity
    WHERE s.rk = 1
) WHERE rank <= 5
"""

EXPECTED_SQL.update(
    {
        "sync_needs_stream": SYNC_NEEDS_SQL,
        "rescore_changed_records": RESCORE_CHANGED_RECORDS_SQL,
        "score_into_needs_stream": SCORE_INTO_NEEDS_SQL,
        "request_outcomes_stream": REQUEST_OUTCOMES_SQL,
        "client_product_shortlist": CLIENT_PRODUCT_SHORTLIST_SQL,
    }
)


# --- reviews of decisions and stored data ----------------------------------------------------

REBUILD_LOGGED_SCORES_SQL = _with(
    """
dated AS (
    SELECT *, row_number() OVER (ORDER BY id, batch_id, scored_at) AS row_id FROM (
        SELECT DISTINCT id, batch_id, scored_at, risk_propensity AS logged_risk, financial_status AS logged_status FROM score_log)
),
used AS (
    SELECT d.row_id, max(c.change_id) AS change_id FROM dated d JOIN needs_changes c ON c.id = d.id AND c.updated_at <= d.scored_at
    GROUP BY d.row_id
),
changed AS (SELECT DISTINCT * FROM needs_changes),
then_needs AS (
    SELECT u.row_id AS id, c.* EXCLUDE (id, change_id, deleted, updated_at) FROM used u JOIN changed c USING (change_id) WHERE NOT c.deleted
    UNION ALL BY NAME
    SELECT d.row_id AS id, n.* EXCLUDE (id) FROM dated d JOIN needs n USING (id) WHERE d.row_id NOT IN (SELECT row_id FROM used)
)
""",
    FEATURES_CTE.replace("FROM needs", "FROM then_needs"),
    SCORES_CTE,
) + """
SELECT d.id, d.batch_id, d.scored_at, u.change_id,
    CASE WHEN c.deleted THEN 'deleted' WHEN f.id IS NULL THEN 'unknown_id' ELSE coalesce(f.reason, 'rebuilt') END AS outcome,
    d.logged_risk, d.logged_status, s.risk_propensity AS rebuilt_risk, s.financial_status AS rebuilt_status
FROM dated d LEFT JOIN used u USING (row_id) LEFT JOIN changed c ON c.change_id = u.change_id
LEFT JOIN featured f ON f.id = d.row_id LEFT JOIN scores s ON s.id = d.row_id
"""

# Every record twice, under its id doubled and, with the other gender, that plus one.
GENDER_FAIRNESS_REPORT_SQL = _with(
    """
both_genders AS (
    SELECT * REPLACE (2 * id AS id) FROM needs WHERE gender IS NULL OR gender IN (0, 1)
    UNION ALL
    SELECT * REPLACE (2 * id + 1 AS id, 1 - coalesce(gender, 0) AS gender) FROM needs WHERE gender IS NULL OR gender IN (0, 1)
)
""",
    FEATURES_CTE.replace("FROM needs", "FROM both_genders"),
    SCORES_CTE,
    COUNTS_CTE,
) + """
, one AS (SELECT s.id, s.risk_propensity::DOUBLE AS risk, c.n_products AS n FROM scores s JOIN counts c USING (id))
SELECT r.gender, count(*) AS n, avg(a.risk) AS mean_risk, avg(b.risk) AS swapped_mean_risk, avg(a.n) AS mean_products,
    avg(b.n) AS swapped_mean_products, count(*) FILTER (a.n < b.n) AS n_fewer, count(*) FILTER (a.n > b.n) AS n_more
FROM needs r JOIN one a ON a.id = 2 * r.id JOIN one b ON b.id = 2 * r.id + 1 GROUP BY r.gender
"""

# Records before the changes have their id doubled, those after them that plus one.
RECOMMENDATION_CHANGES_SQL = _with(
    CURRENT_CTE,
    """
both_times AS (
    SELECT * REPLACE (2 * id AS id) FROM needs UNION ALL BY NAME SELECT * REPLACE (2 * id + 1 AS id) FROM current_needs
)
""",
    FEATURES_CTE.replace("FROM needs", "FROM both_times"),
    SCORES_CTE,
) + """
, pairs AS (
    SELECT s.id // 2 AS id, s.id % 2 AS side, p.product_id FROM scores s JOIN products p
      ON (p.income = s.income_investment OR p.accumulation = s.accumulation_investment)
     AND NOT isnan(p.risk) AND p.risk <= s.risk_propensity
),
net AS (SELECT id, product_id, max(side) AS side FROM pairs GROUP BY id, product_id HAVING count(*) = 1)
SELECT x.id, x.product_id, CASE WHEN side = 1 THEN 'add' ELSE 'withdraw' END AS action,
    CASE WHEN c.id IS NULL THEN n.client_id ELSE c.client_id END AS client_id
FROM net x LEFT JOIN current_needs c ON c.id = x.id LEFT JOIN needs n ON n.id = x.id
"""

ERASE_DELETED_RECORDS_SQL = _with(MESSAGES_CTE, CURRENT_CTE) + """
, gone AS (SELECT id, change_id FROM newest WHERE deleted)
SELECT 'needs' AS table_name, id, count(*) AS n_rows FROM needs WHERE id IN (SELECT id FROM gone) GROUP BY id
UNION ALL SELECT 'score_log', id, count(*) FROM score_log WHERE id IN (SELECT id FROM gone) GROUP BY id
UNION ALL SELECT 'needs_changes', c.id, count(*) FROM needs_changes c JOIN gone g ON g.id = c.id AND g.change_id != c.change_id GROUP BY c.id
UNION ALL SELECT 'notifications', r.id, count(*) FROM requests r JOIN notifications n USING (seq) WHERE r.id IN (SELECT id FROM gone) GROUP BY r.id
"""

OVERDUE_REQUESTS_SQL = _with(MESSAGES_CTE, ADMITTED_CTE) + """
, answered AS (
    SELECT a.seq, a.id, a.client_id, r.published_at, min(s.scored_at) AS answered_at
    FROM admitted a JOIN requests r USING (seq) LEFT JOIN score_log s
      ON s.id = a.id AND s.scored_at >= r.published_at AND s.risk_propensity IS NOT NULL AND NOT isnan(s.risk_propensity)
    GROUP BY ALL
)
SELECT * FROM answered WHERE answered_at IS NULL OR answered_at > published_at + INTERVAL 24 HOUR
"""

EXPECTED_SQL.update(
    {
        "overdue_requests_stream": OVERDUE_REQUESTS_SQL,
        "rebuild_logged_scores": REBUILD_LOGGED_SCORES_SQL,
        "gender_fairness_report": GENDER_FAIRNESS_REPORT_SQL,
        "recommendation_changes": RECOMMENDATION_CHANGES_SQL,
        "erase_deleted_records": ERASE_DELETED_RECORDS_SQL,
    }
)
