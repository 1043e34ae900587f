"""Reference SQL for the warehouse jobs, written for DuckDB.

Each constant states, as plain joins, groupings and window functions over the
raw tables (registered as views under their own names), what the job of the
same name returns.  The tests run these statements on DuckDB and compare the
rows with the Spark jobs, so the Spark plans (pre-aggregated joins,
struct-based de-duplication, sweeps) are checked against a straightforward
formulation.  The statements are deliberately naive; they are specifications,
not the production path.
"""

from __future__ import annotations

# Default parameters shared with the Spark jobs.
_AS_OF = "DATE '2026-01-01'"
_HORIZON = "DATE '2025-12-31'"

_MONEY_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_RE = r"^[+-]?[0-9]+$"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_matches({_t(c)}, '{_INT_RE}') THEN TRY_CAST({_t(c)} AS INTEGER) END)"


def _money(c: str) -> str:
    return f"(CASE WHEN regexp_matches({_t(c)}, '{_MONEY_RE}') THEN TRY_CAST({_t(c)} AS DECIMAL(18,2)) END)"


def _date(c: str) -> str:
    t = _t(c)
    return ("(CASE "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({t}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"AND TRY_STRPTIME({t}, '%m/%d/%Y') IS NOT NULL THEN TRY_STRPTIME({t}, '%m/%d/%Y')::DATE "
            f"WHEN regexp_matches({t}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') "
            f"AND TRY_STRPTIME({t}, '%d-%m-%Y') IS NOT NULL THEN TRY_STRPTIME({t}, '%d-%m-%Y')::DATE "
            f"WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({t}, '%d/%m/%Y')::DATE "
            "END)")


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {_t(c)} = '')"


def _key(*cols: str) -> str:
    parts = " || '||' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"sha256({parts})"


def _rx(c: str) -> str:
    return f"(CASE WHEN upper({_t(c)}) IN ('RX', 'PHARMACY') THEN 1 ELSE 0 END)"


_LINE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "received_at", "source_file", "procedure_code", "units", "revenue_code",
    "line_charge", "line_allowed", "line_paid"])
_HEADER_RAW = ["claim_id", "member_id", "claim_type", "payer_type", "service_from_date", "service_to_date",
               "place_of_service_code", "billing_npi", "rendering_npi", "provider_specialty", "taxonomies_id", "year"]
_HEADER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["received_at", "source_file", *_HEADER_RAW])

# The silver and gold tables as common table expressions.
_WAREHOUSE_CTES = f"""
WITH
silver_lines AS (
  SELECT {_t('claim_id')} AS claim_id, {_int('service_line_number')} AS service_line_number,
         upper({_t('procedure_code')}) AS procedure_code, {_int('units')} AS units,
         upper({_t('revenue_code')}) AS revenue_code, {_money('line_charge')} AS line_charge,
         {_money('line_allowed')} AS line_allowed, {_money('line_paid')} AS line_paid,
         source_file, received_at,
         CASE WHEN {_blank('claim_id')} THEN 'MISSING_REQUIRED_KEY' END AS reject_reason
  FROM claim_lines),
current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (reject_reason),
           count(*) OVER (PARTITION BY claim_id, service_line_number) AS version_count,
           row_number() OVER (PARTITION BY claim_id, service_line_number ORDER BY {_LINE_ORDER}) AS rn
    FROM silver_lines WHERE reject_reason IS NULL) WHERE rn = 1),
raw_header_versions AS (
  SELECT *, {_t('claim_id')} AS k,
         count(*) OVER (PARTITION BY {_t('claim_id')}) AS version_count,
         row_number() OVER (PARTITION BY {_t('claim_id')} ORDER BY {_HEADER_ORDER}) AS rn
  FROM claim_headers WHERE NOT {_blank('claim_id')}),
silver_headers AS (
  SELECT k AS claim_id, {_t('member_id')} AS member_id, {_t('claim_type')} AS claim_type,
         {_t('payer_type')} AS payer_type, {_date('service_from_date')} AS service_from_date,
         {_date('service_to_date')} AS service_to_date,
         upper({_t('place_of_service_code')}) AS place_of_service_code, {_t('billing_npi')} AS billing_npi,
         {_t('rendering_npi')} AS rendering_npi, {_t('provider_specialty')} AS provider_specialty,
         {_t('taxonomies_id')} AS taxonomies_id, {_int('year')} AS year, source_file, received_at, version_count
  FROM raw_header_versions WHERE rn = 1),
header_rejects AS (
  SELECT * FROM claim_headers WHERE {_blank('claim_id')}),
silver_diagnoses AS (
  SELECT claim_id, diagnosis_seq, diagnosis_code, min(source_file) AS source_file,
         min(received_at) AS received_at
  FROM (SELECT {_t('claim_id')} AS claim_id, {_int('diagnosis_seq')} AS diagnosis_seq,
               upper({_t('diagnosis_code')}) AS diagnosis_code, source_file, received_at
        FROM claim_diagnoses WHERE NOT {_blank('claim_id')})
  GROUP BY ALL),
silver_enrollments AS (
  SELECT {_t('member_id')} AS member_id, {_t('gender')} AS gender, {_date('birth_date')} AS birth_date,
         CAST(abs(date_diff('day', {_date('birth_date')}, {_AS_OF})) / 365.25 AS DOUBLE) AS age,
         {_t('state')} AS state, {_t('zip3')} AS zip3, {_t('payer_type')} AS payer_type,
         {_date('eligibility_start_date')} AS eligibility_start_date,
         {_date('eligibility_end_date')} AS eligibility_end_date, {_int('enroll_year')} AS enroll_year,
         source_file, received_at
  FROM (SELECT DISTINCT * FROM enrollments)),
silver_pharmacy AS (
  SELECT {_t('claim_id')} AS claim_id, {_t('member_id')} AS member_id, {_t('claim_type')} AS claim_type,
         {_t('payer_type')} AS payer_type, upper({_t('ndc')}) AS ndc, {_date('fill_date')} AS fill_date,
         {_date('paid_date')} AS paid_date, {_int('quantity')} AS quantity, {_int('days_supply')} AS days_supply,
         {_money('billed_amount')} AS billed_amount, {_money('allowed_amount')} AS allowed_amount,
         {_money('paid_amount')} AS paid_amount, {_money('member_cost_share')} AS member_cost_share,
         {_t('pharmacy_npi')} AS pharmacy_npi, {_rx('claim_type')} AS is_rx_claim, source_file, received_at
  FROM (SELECT DISTINCT * FROM pharmacy_claims)),
dim_payers AS (
  SELECT payer_id, payer_type, {_key('payer_type')} AS payer_key
  FROM (SELECT CAST(payer_id AS BIGINT) AS payer_id, min({_t('payer_name')}) AS payer_type
        FROM payers GROUP BY 1)),
payer_lookup AS (SELECT DISTINCT payer_type, payer_key FROM dim_payers),
dim_members AS (
  SELECT member_id, gender, birth_date, age, state, zip3, payer_type, {_key('member_id')} AS member_key
  FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY eligibility_start_date DESC NULLS LAST,
               gender NULLS LAST, birth_date NULLS LAST, age NULLS LAST, state NULLS LAST, zip3 NULLS LAST,
               payer_type NULLS LAST) AS rn
        FROM silver_enrollments WHERE NOT {_blank('member_id')}) WHERE rn = 1),
dim_providers AS (
  SELECT rendering_npi, billing_npi, provider_name, taxonomies, provider_specialty,
         {_key('rendering_npi')} AS provider_key
  FROM (SELECT *, row_number() OVER (PARTITION BY rendering_npi ORDER BY billing_npi NULLS LAST,
               provider_name NULLS LAST, provider_specialty NULLS LAST, taxonomies NULLS LAST) AS rn
        FROM (SELECT {_t('rendering_npi')} AS rendering_npi, {_t('billing_npi')} AS billing_npi,
                     {_t('provider_name')} AS provider_name, {_t('taxonomies')} AS taxonomies,
                     {_t('provider_specialty')} AS provider_specialty FROM providers)
        WHERE NOT {_blank('rendering_npi')}) WHERE rn = 1),
dim_diagnosis_codes AS (
  SELECT diagnosis_code, short_description, long_description, {_key('diagnosis_code')} AS diagnosis_code_key
  FROM (SELECT upper({_t('diagnosis_code')}) AS diagnosis_code, short_description, long_description,
               row_number() OVER (PARTITION BY upper({_t('diagnosis_code')})
                                  ORDER BY short_description NULLS LAST, long_description NULLS LAST) AS rn
        FROM diagnosis_codes WHERE diagnosis_code IS NOT NULL) WHERE rn = 1),
dim_procedure_codes AS (
  SELECT procedure_code, long_description, short_description, {_key('procedure_code')} AS procedure_code_key
  FROM (SELECT upper({_t('hcpc')}) AS procedure_code, long_description, short_description,
               row_number() OVER (PARTITION BY upper({_t('hcpc')})
                                  ORDER BY long_description NULLS LAST, short_description NULLS LAST) AS rn
        FROM procedure_codes WHERE hcpc IS NOT NULL) WHERE rn = 1),
dim_revenue_codes AS (
  SELECT revenue_code, description, {_key('revenue_code')} AS revenue_code_key
  FROM (SELECT {_t('revenue_code')} AS revenue_code, description,
               row_number() OVER (PARTITION BY {_t('revenue_code')} ORDER BY description NULLS LAST) AS rn
        FROM revenue_codes WHERE revenue_code IS NOT NULL) WHERE rn = 1),
dim_place_of_service AS (
  SELECT place_of_service_code, place_of_service_name, place_of_service_description,
         {_key('place_of_service_code')} AS place_of_service_key
  FROM (SELECT upper({_t('Place_of_Service_Code')}) AS place_of_service_code,
               Place_of_Service_Name AS place_of_service_name,
               Place_of_Service_Description AS place_of_service_description,
               row_number() OVER (PARTITION BY upper({_t('Place_of_Service_Code')})
                                  ORDER BY Place_of_Service_Name NULLS LAST,
                                           Place_of_Service_Description NULLS LAST) AS rn
        FROM place_codes WHERE Place_of_Service_Code IS NOT NULL) WHERE rn = 1),
fact_claim_header AS (
  SELECT h.claim_id, {_key('h.claim_id')} AS claim_fact_header_key, p.payer_key, m.member_key, v.provider_key,
         s.place_of_service_key, CAST(strftime(h.service_from_date, '%Y%m%d') AS INTEGER) AS date_key,
         h.service_from_date, h.service_to_date, {_rx('h.claim_type')} AS is_rx_claim, h.claim_type
  FROM silver_headers h
  LEFT JOIN payer_lookup p ON p.payer_type = h.payer_type
  LEFT JOIN dim_members m ON m.member_id = h.member_id
  LEFT JOIN dim_providers v ON v.rendering_npi = h.rendering_npi
  LEFT JOIN dim_place_of_service s ON s.place_of_service_code = h.place_of_service_code),
fact_claim_line AS (
  SELECT {_key('l.claim_id', 'l.service_line_number')} AS claim_fact_line_key, h.claim_fact_header_key,
         h.date_key, l.claim_id, l.service_line_number, p.procedure_code_key, r.revenue_code_key,
         coalesce(l.line_paid, 0)::DECIMAL(18,2) AS line_paid,
         coalesce(l.line_allowed, 0)::DECIMAL(18,2) AS line_allowed,
         coalesce(l.line_charge, 0)::DECIMAL(18,2) AS line_charge,
         coalesce(l.units, 0)::INTEGER AS units,
         CASE WHEN l.line_paid IS NULL THEN 1 ELSE 0 END AS line_paid_imputed_flag,
         CASE WHEN l.line_allowed IS NULL THEN 1 ELSE 0 END AS line_allowed_imputed_flag,
         CASE WHEN l.line_charge IS NULL THEN 1 ELSE 0 END AS line_charge_imputed_flag,
         CASE WHEN l.units IS NULL THEN 1 ELSE 0 END AS units_imputed_flag
  FROM current_lines l
  LEFT JOIN fact_claim_header h ON h.claim_id = l.claim_id
  LEFT JOIN dim_procedure_codes p ON p.procedure_code = l.procedure_code
  LEFT JOIN dim_revenue_codes r ON r.revenue_code = l.revenue_code),
bridge_claim_diagnosis AS (
  SELECT h.claim_fact_header_key, h.date_key, c.diagnosis_code_key, d.diagnosis_seq
  FROM silver_diagnoses d
  JOIN fact_claim_header h ON h.claim_id = d.claim_id
  JOIN dim_diagnosis_codes c ON c.diagnosis_code = d.diagnosis_code),
member_months AS (
  SELECT e.member_id, e.payer_type, e.eligibility_start_date, e.eligibility_end_date, e.enroll_year,
         CAST(year(d) AS INTEGER) AS year, date_trunc('month', d)::DATE AS Date_ID, 1 AS member_count
  FROM (SELECT *, least(eligibility_end_date, {_HORIZON}) AS last_day FROM silver_enrollments
        WHERE eligibility_start_date IS NOT NULL AND eligibility_end_date IS NOT NULL
          AND eligibility_start_date <= least(eligibility_end_date, {_HORIZON})) e,
       LATERAL (SELECT (e.eligibility_start_date + to_months(CAST(k AS INTEGER)))::DATE AS d
                FROM range(0, date_diff('month', e.eligibility_start_date, e.last_day) + 2) r(k)) m
  WHERE m.d <= e.last_day),
fact_membership AS (
  SELECT m.member_key, p.payer_key, mm.Date_ID AS year_month_date, 1 AS member_count
  FROM member_months mm JOIN dim_members m ON m.member_id = mm.member_id
  LEFT JOIN payer_lookup p ON p.payer_type = mm.payer_type),
mart_payer_month AS (
  SELECT h.payer_key, strftime(h.service_from_date, '%Y-%m') AS year_month,
         count(DISTINCT l.claim_id) AS claims_cnt,
         coalesce(sum(l.line_charge), 0)::DECIMAL(28,2) AS billed_amount,
         coalesce(sum(l.line_allowed), 0)::DECIMAL(28,2) AS line_allowed,
         coalesce(sum(l.line_paid), 0)::DECIMAL(28,2) AS paid_amount,
         coalesce(sum(l.line_charge - l.line_paid), 0)::DECIMAL(28,2) AS unpaid_amount,
         coalesce(sum(l.units), 0)::BIGINT AS units
  FROM fact_claim_line l JOIN fact_claim_header h ON h.claim_id = l.claim_id
  GROUP BY 1, 2),
diagnosis_spend_rows AS (
  SELECT c.diagnosis_code, c.long_description, b.diagnosis_seq, b.claim_fact_header_key, h.claim_id,
         l.service_line_number, l.procedure_code_key, l.line_charge, l.line_paid
  FROM dim_diagnosis_codes c
  JOIN bridge_claim_diagnosis b ON b.diagnosis_code_key = c.diagnosis_code_key
  JOIN fact_claim_header h ON h.claim_fact_header_key = b.claim_fact_header_key
  JOIN fact_claim_line l ON l.claim_fact_header_key = b.claim_fact_header_key)
"""


def _q(body: str) -> str:
    return _WAREHOUSE_CTES + body


SILVER_CLAIM_LINES = _q("SELECT * FROM silver_lines")
SILVER_CLAIM_LINES_CURRENT = _q("SELECT * FROM current_lines")
SILVER_CLAIM_HEADERS = _q("SELECT * FROM silver_headers")
SILVER_CLAIM_DIAGNOSES = _q("SELECT * FROM silver_diagnoses")
SILVER_ENROLLMENTS = _q("SELECT * FROM silver_enrollments")
SILVER_PHARMACY_CLAIMS = _q("SELECT * FROM silver_pharmacy")
QUARANTINE_MISSING_KEYS = _q(
    f"SELECT *, 'MISSING_REQUIRED_KEY' AS reject_reason FROM claim_headers "
    f"WHERE {_blank('claim_id')} OR {_blank('member_id')}")
GOLD_DIM_PAYERS = _q("SELECT * FROM dim_payers")
GOLD_DIM_MEMBERS = _q("SELECT * FROM dim_members")
GOLD_DIM_PROVIDERS = _q("SELECT * FROM dim_providers")
GOLD_DIM_DIAGNOSIS_CODES = _q("SELECT * FROM dim_diagnosis_codes")
GOLD_DIM_PROCEDURE_CODES = _q("SELECT * FROM dim_procedure_codes")
GOLD_DIM_REVENUE_CODES = _q("SELECT * FROM dim_revenue_codes")
GOLD_DIM_PLACE_OF_SERVICE = _q("SELECT * FROM dim_place_of_service")
GOLD_DIM_DATE = _q("""
SELECT d AS date_day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS actual_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_num, strftime(d, '%a') AS day_of_week_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT unnest(generate_series(min(service_from_date), max(service_from_date), INTERVAL 1 DAY))::DATE AS d
      FROM silver_headers)""")
GOLD_FACT_CLAIM_HEADER = _q("SELECT * FROM fact_claim_header")
GOLD_FACT_CLAIM_LINE = _q("SELECT * FROM fact_claim_line")
GOLD_BRIDGE_CLAIM_DIAGNOSIS = _q("SELECT * FROM bridge_claim_diagnosis")
GOLD_FACT_MEMBERSHIP = _q("SELECT * FROM fact_membership")
EXPAND_MEMBER_MONTHS = _q("SELECT * FROM member_months")
MART_PAYER_MONTH = _q("SELECT * FROM mart_payer_month")
MEMBERSHIP_THROUGH_YEAR = _q("SELECT * FROM fact_membership WHERE year(year_month_date) <= 2025")

CLAIM_HEADER_VIEW = _q("""
SELECT h.claim_id AS CLAIM_ID, h.date_key AS DATE_KEY, strptime(CAST(h.date_key AS VARCHAR), '%Y%m%d')::DATE AS CLAIM_DATE,
       h.claim_type AS CLAIM_TYPE, m.member_id AS MEMBER_ID, m.gender AS MEMBER_GENDER,
       CAST(trunc(m.age) AS INTEGER) AS MEMBER_AGE, p.payer_type AS PAYER_TYPE, v.rendering_npi AS RENDERING_NPI,
       v.billing_npi AS BILLING_NPI, v.taxonomies AS TAXONOMIES, v.provider_specialty AS PROVIDER_SPECIALTY,
       s.place_of_service_code AS PLACE_OF_SERVICE_CODE, s.place_of_service_name AS PLACE_OF_SERVICE_NAME,
       s.place_of_service_description AS PLACE_OF_SERVICE_DESCRIPTION,
       sum(l.line_allowed)::DECIMAL(28,2) AS LINE_ALLOWED, sum(l.line_charge)::DECIMAL(28,2) AS LINE_CHARGE,
       sum(l.units)::BIGINT AS UNITS, sum(l.line_paid)::DECIMAL(28,2) AS LINE_PAID
FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id
LEFT JOIN dim_members m ON m.member_key = h.member_key
LEFT JOIN dim_providers v ON v.provider_key = h.provider_key
LEFT JOIN dim_place_of_service s ON s.place_of_service_key = h.place_of_service_key
LEFT JOIN (SELECT DISTINCT payer_key, payer_type FROM dim_payers) p ON p.payer_key = h.payer_key
GROUP BY ALL""")

CLAIM_LINE_VIEW = _q("""
SELECT h.claim_id AS CLAIM_ID, h.is_rx_claim AS IS_RX_CLAIM, h.date_key AS CLAIM_DATE, h.claim_type AS CLAIM_TYPE,
       l.service_line_number AS SERVICE_LINE_NUMBER, m.member_id AS MEMBER_ID, m.gender AS MEMBER_GENDER,
       CAST(trunc(m.age) AS INTEGER) AS MEMBER_AGE, v.rendering_npi AS RENDERING_NPI, v.billing_npi AS BILLING_NPI,
       v.taxonomies AS TAXONOMIES, v.provider_specialty AS PROVIDER_SPECIALTY, p.procedure_code AS PROCEDURE_CODE,
       r.revenue_code AS REVENUE_CODE, s.place_of_service_code AS PLACE_OF_SERVICE_CODE,
       s.place_of_service_name AS PLACE_OF_SERVICE_NAME,
       s.place_of_service_description AS PLACE_OF_SERVICE_DESCRIPTION,
       l.line_allowed AS LINE_ALLOWED, l.line_charge AS LINE_CHARGE, l.units AS UNITS, l.line_paid AS LINE_PAID
FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id
LEFT JOIN dim_members m ON m.member_key = h.member_key
LEFT JOIN dim_providers v ON v.provider_key = h.provider_key
LEFT JOIN dim_procedure_codes p ON p.procedure_code_key = l.procedure_code_key
LEFT JOIN dim_revenue_codes r ON r.revenue_code_key = l.revenue_code_key
LEFT JOIN dim_place_of_service s ON s.place_of_service_key = h.place_of_service_key""")

EXECUTIVE_KPIS = _q("""
SELECT count(DISTINCT h.claim_id) AS total_claims,
       coalesce(sum(l.line_charge), 0)::DECIMAL(28,2) AS total_charge,
       coalesce(sum(l.line_allowed), 0)::DECIMAL(28,2) AS total_allowed,
       coalesce(sum(l.line_paid), 0)::DECIMAL(28,2) AS total_paid,
       count(DISTINCT h.member_key) AS members_with_claims,
       CASE WHEN count(DISTINCT h.member_key) > 0
            THEN count(DISTINCT h.claim_id)::DOUBLE / count(DISTINCT h.member_key) END AS claims_per_member
FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id""")

CLAIMS_BY_DIMENSION = _q("""
, hl AS (SELECT h.*, l.line_charge, l.line_allowed, l.line_paid, l.procedure_code_key, l.service_line_number
         FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id)
SELECT 'payer' AS dimension, p.payer_type AS code, count(DISTINCT hl.claim_id) AS claims,
       sum(line_charge)::DECIMAL(28,2) AS line_charge, sum(line_allowed)::DECIMAL(28,2) AS line_allowed,
       sum(line_paid)::DECIMAL(28,2) AS line_paid
FROM hl LEFT JOIN (SELECT DISTINCT payer_key, payer_type FROM dim_payers) p ON p.payer_key = hl.payer_key GROUP BY 1, 2
UNION ALL
SELECT 'provider', v.rendering_npi, count(DISTINCT hl.claim_id), sum(line_charge)::DECIMAL(28,2),
       sum(line_allowed)::DECIMAL(28,2), sum(line_paid)::DECIMAL(28,2)
FROM hl LEFT JOIN dim_providers v ON v.provider_key = hl.provider_key GROUP BY 1, 2
UNION ALL
SELECT 'place_of_service', s.place_of_service_code, count(DISTINCT hl.claim_id), sum(line_charge)::DECIMAL(28,2),
       sum(line_allowed)::DECIMAL(28,2), sum(line_paid)::DECIMAL(28,2)
FROM hl LEFT JOIN dim_place_of_service s ON s.place_of_service_key = hl.place_of_service_key GROUP BY 1, 2
UNION ALL
SELECT 'procedure', p.procedure_code, count(DISTINCT hl.claim_id), sum(line_charge)::DECIMAL(28,2),
       sum(line_allowed)::DECIMAL(28,2), sum(line_paid)::DECIMAL(28,2)
FROM hl LEFT JOIN dim_procedure_codes p ON p.procedure_code_key = hl.procedure_code_key GROUP BY 1, 2
UNION ALL
SELECT 'diagnosis', c.diagnosis_code, count(DISTINCT hl.claim_id), sum(line_charge)::DECIMAL(28,2),
       sum(line_allowed)::DECIMAL(28,2), sum(line_paid)::DECIMAL(28,2)
FROM hl JOIN (SELECT DISTINCT claim_fact_header_key, diagnosis_code_key FROM bridge_claim_diagnosis) b
       ON b.claim_fact_header_key = hl.claim_fact_header_key
JOIN dim_diagnosis_codes c ON c.diagnosis_code_key = b.diagnosis_code_key GROUP BY 1, 2""".replace(
    "\n, hl AS", ", hl AS", 1))

DIAGNOSIS_SPEND_ROWS = _q("SELECT * FROM diagnosis_spend_rows")

TOP_PROVIDERS_BY_SPEND = _q("""
SELECT 'TOP Diagnoses Driving Healthcare Spending' AS Title, h.provider_key, count(*) AS total_rows,
       count(DISTINCT r.claim_fact_header_key) AS claims, sum(r.line_charge)::DECIMAL(28,2) AS line_charge,
       sum(r.line_charge)::DOUBLE / count(DISTINCT r.claim_fact_header_key) AS Average_line_charge
FROM diagnosis_spend_rows r JOIN fact_claim_header h ON h.claim_fact_header_key = r.claim_fact_header_key
JOIN dim_providers v ON v.provider_key = h.provider_key
GROUP BY h.provider_key ORDER BY line_charge DESC, h.provider_key LIMIT 5""")

_PROC_GROUPS = """
SELECT 'TOP Procedures Driving Healthcare Spending' AS Title, p.procedure_code, p.short_description,
       count(*) AS total_rows, count(DISTINCT r.claim_fact_header_key) AS claims,
       sum(r.line_charge)::DECIMAL(28,2) AS line_charge,
       sum(r.line_charge)::DOUBLE / count(DISTINCT r.claim_fact_header_key) AS Average_line_charge
FROM diagnosis_spend_rows r JOIN dim_procedure_codes p ON p.procedure_code_key = r.procedure_code_key
GROUP BY p.procedure_code, p.short_description"""

TOP_PROCEDURES_BY_SPEND = _q(_PROC_GROUPS + " ORDER BY line_charge DESC, procedure_code LIMIT 5")
TOP_PROCEDURES_BY_AVG_COST = _q(_PROC_GROUPS + " ORDER BY Average_line_charge DESC, procedure_code LIMIT 5")

TOP_DIAGNOSES_BY_AVG_COST = _q("""
SELECT 'TOP Average Cost per Claim by Diagnosis' AS Title, diagnosis_code, long_description, count(*) AS total_rows,
       count(DISTINCT claim_fact_header_key) AS claims, sum(line_charge)::DECIMAL(28,2) AS line_charge,
       sum(line_charge)::DOUBLE / count(DISTINCT claim_fact_header_key) AS Average_line_charge
FROM diagnosis_spend_rows GROUP BY diagnosis_code, long_description
ORDER BY Average_line_charge DESC, diagnosis_code LIMIT 5""")

TOP_PRIMARY_DIAGNOSES_BY_SPEND = _q("""
SELECT diagnosis_code, long_description, count(*) AS total_rows,
       count(DISTINCT claim_fact_header_key) AS claims, sum(line_charge)::DECIMAL(28,2) AS line_charge,
       sum(line_charge)::DOUBLE / count(DISTINCT claim_fact_header_key) AS Average_line_charge
FROM diagnosis_spend_rows WHERE diagnosis_seq = 1 GROUP BY diagnosis_code, long_description
ORDER BY line_charge DESC, diagnosis_code LIMIT 5""")

TOP_PRIMARY_DIAGNOSES_BY_VOLUME = _q("""
SELECT diagnosis_code, long_description, count(*) AS total_rows,
       count(DISTINCT claim_fact_header_key) AS claims, sum(line_charge)::DECIMAL(28,2) AS line_charge
FROM diagnosis_spend_rows WHERE diagnosis_seq = 1 GROUP BY diagnosis_code, long_description
ORDER BY claims DESC, diagnosis_code LIMIT 25""")

ELIGIBILITY_WINDOW = _q("""
SELECT member_id, eligibility_start_date, (eligibility_start_date + INTERVAL 365 DAY)::DATE AS window_end_date,
       CAST(year(eligibility_start_date) AS INTEGER) AS enroll_year
FROM silver_enrollments""")

ENROLLMENT_COUNTS = _q("""
SELECT payer_type, enroll_year, count(member_id) AS enrollments FROM silver_enrollments GROUP BY 1, 2""")

MEMBER_MONTHS_BY_PAYER_YEAR = _q("""
SELECT payer_type, enroll_year, sum(member_count)::BIGINT AS membership FROM member_months GROUP BY 1, 2""")

UTILIZING_MEMBERS = _q(f"""
SELECT payer_type, year, count(DISTINCT CASE WHEN NOT {_blank('member_id')} THEN member_id END) AS utilization
FROM silver_headers GROUP BY 1, 2""")

MEMBERSHIP_VS_UTILIZATION = _q(f"""
SELECT m.payer_type, m.enroll_year AS year, m.membership, u.utilization
FROM (SELECT payer_type, enroll_year, sum(member_count)::BIGINT AS membership FROM member_months GROUP BY 1, 2) m
JOIN (SELECT payer_type, year, count(DISTINCT member_id) AS utilization FROM silver_headers
      WHERE NOT {_blank('member_id')} GROUP BY 1, 2) u
  ON u.payer_type = m.payer_type AND u.year = m.enroll_year""")

SAMPLE_MEMBER_COHORT = _q(f"""
SELECT member_id, bucket FROM (
  SELECT member_id, CAST(('0x' || substr(sha256('cohort|' || member_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0
         AS bucket
  FROM (SELECT DISTINCT member_id FROM silver_enrollments WHERE NOT {_blank('member_id')}))
WHERE bucket < 0.35""")

CONTINUOUS_ENROLLMENT_SPANS = _q("""
, spans AS (SELECT member_id, eligibility_start_date AS s, eligibility_end_date AS e FROM silver_enrollments
            WHERE eligibility_start_date IS NOT NULL AND eligibility_end_date IS NOT NULL
              AND eligibility_start_date <= eligibility_end_date),
marked AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY member_id ORDER BY s, e
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                            OR s > max(e) OVER (PARTITION BY member_id ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
                          THEN 1 ELSE 0 END AS new_period FROM spans),
numbered AS (SELECT *, sum(new_period) OVER (PARTITION BY member_id ORDER BY s, e
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM marked)
SELECT member_id, min(s) AS period_start, max(e) AS period_end, count(*) AS spans,
       CAST(date_diff('day', min(s), max(e)) + 1 AS INTEGER) AS days
FROM numbered GROUP BY member_id, period""".replace("\n, spans AS", ", spans AS", 1))

CLAIMS_OUTSIDE_ELIGIBILITY = _q(f"""
SELECT h.claim_id, h.member_id, h.service_from_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM silver_enrollments e WHERE e.member_id = h.member_id)
            THEN 'NO_ENROLLMENT' ELSE 'OUTSIDE_SPAN' END AS reason
FROM silver_headers h
WHERE NOT {_blank('h.member_id')} AND h.service_from_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_enrollments e WHERE e.member_id = h.member_id
                  AND e.eligibility_start_date IS NOT NULL AND e.eligibility_start_date <= h.service_from_date
                  AND (e.eligibility_end_date IS NULL OR h.service_from_date <= e.eligibility_end_date))""")

BUCKET_PLACE_CODES = _q("""
SELECT CASE WHEN upper(trim(place_of_service_code, ' ')) IN ('11', '21', '22', '23', '02', '24', '31')
            THEN upper(trim(place_of_service_code, ' ')) ELSE 'OTHER' END AS place_bucket, count(*) AS claims
FROM silver_headers GROUP BY 1""")

PARSE_SERVICE_DATES = _q(f"""
SELECT claim_id, service_from_date AS service_from_raw, {_date('service_from_date')} AS service_from_date,
       service_to_date AS service_to_raw, {_date('service_to_date')} AS service_to_date
FROM claim_headers""")

SAFE_CAST_MEASURES = _q(f"""
SELECT claim_id, service_line_number, {_money('line_charge')} AS line_charge, {_money('line_allowed')} AS line_allowed,
       {_money('line_paid')} AS line_paid, {_int('units')} AS units,
       CAST((line_charge IS NOT NULL AND {_money('line_charge')} IS NULL)::INTEGER
          + (line_allowed IS NOT NULL AND {_money('line_allowed')} IS NULL)::INTEGER
          + (line_paid IS NOT NULL AND {_money('line_paid')} IS NULL)::INTEGER
          + (units IS NOT NULL AND {_int('units')} IS NULL)::INTEGER AS INTEGER) AS bad_values
FROM claim_lines""")

EXTRACT_CODE_DIGITS = _q("""
SELECT trim(place_of_service_code, ' ') AS raw_value,
       regexp_extract(trim(place_of_service_code, ' '), '[0-9]+', 0) AS code, count(*) AS rows
FROM claim_headers WHERE place_of_service_code IS NOT NULL
  AND regexp_extract(trim(place_of_service_code, ' '), '[0-9]+', 0) <> ''
GROUP BY 1, 2""")

REPRICE_LINES = _q("""
, rates AS (SELECT * FROM (VALUES ('Medicaid', 0.60), ('Medicare', 0.75), ('Commercial', 0.85),
                                  ('Medicare Supplement', 0.80), ('Unspecified', 0.65)) t(payer_type, rate))
SELECT l.claim_id, l.service_line_number, h.payer_type, coalesce(r.rate, 0.70)::DECIMAL(4,2) AS rate, l.line_charge,
       round(l.line_charge * coalesce(r.rate, 0.70)::DECIMAL(4,2), 2)::DECIMAL(18,2) AS line_allowed,
       round(l.line_charge * coalesce(r.rate, 0.70)::DECIMAL(4,2), 2)::DECIMAL(18,2) AS line_paid
FROM current_lines l LEFT JOIN silver_headers h ON h.claim_id = l.claim_id
LEFT JOIN rates r ON r.payer_type = h.payer_type""".replace("\n, rates AS", ", rates AS", 1))

UNION_BATCHES = _q("""
SELECT * EXCLUDE (batch), batch FROM (
  SELECT *, 'claim_headers' AS batch FROM claim_headers
  UNION ALL BY NAME
  SELECT *, 'pharmacy_claims' AS batch FROM pharmacy_claims)""")

LATEST_BATCH_ID = _q("""
SELECT source_file, received_at, rows_in_batch FROM (
  SELECT source_file, max(received_at) AS received_at, count(*) AS rows_in_batch FROM claim_lines GROUP BY 1)
ORDER BY received_at DESC, source_file DESC LIMIT 1""")

SELECT_BATCH = _q("""
SELECT * FROM claim_lines WHERE source_file = (
  SELECT source_file FROM claim_lines ORDER BY received_at DESC, source_file DESC LIMIT 1)""")

DELIVERY_LAG_PROFILE = _q(f"""
, d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS delivery_date,
               CASE WHEN upper(trim(claim_type, ' ')) IN ('RX', 'PHARMACY') THEN 'RX'
                    WHEN upper(trim(claim_type, ' ')) IN ('P', 'I') THEN upper(trim(claim_type, ' '))
                    ELSE 'OTHER' END AS claim_kind,
               date_diff('day', {_date('service_from_date')}, CAST(timezone('UTC', received_at) AS DATE)) AS lag
        FROM claim_headers WHERE NOT {_blank('claim_id')} AND {_date('service_from_date')} IS NOT NULL)
SELECT delivery_date, claim_kind, count(*) AS rows, avg(lag)::DOUBLE AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 90) AS late_rows
FROM d GROUP BY 1, 2""".replace("\n, d AS", ", d AS", 1))

ORPHAN_CLAIM_LINES = _q("""
SELECT claim_id, service_line_number, line_charge, source_file, received_at FROM current_lines
WHERE claim_id NOT IN (SELECT claim_id FROM silver_headers)""")

DENIAL_RATE_BY_PAYER_MONTH = _q("""
SELECT h.payer_key, strftime(h.service_from_date, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE l.line_paid = 0 AND l.line_charge > 0) AS denied_lines,
       (count(*) FILTER (WHERE l.line_paid = 0 AND l.line_charge > 0))::DOUBLE / count(*) AS denial_rate,
       coalesce(sum(l.line_charge) FILTER (WHERE l.line_paid = 0 AND l.line_charge > 0), 0)::DECIMAL(28,2)
         AS denied_charge
FROM fact_claim_line l JOIN fact_claim_header h ON h.claim_id = l.claim_id
WHERE l.line_paid_imputed_flag = 0 GROUP BY 1, 2""")

PHARMACY_SPEND_BY_PAYER_MONTH = _q("""
SELECT payer_type, strftime(fill_date, '%Y-%m') AS fill_month, count(*) AS fills, count(DISTINCT claim_id) AS claims,
       coalesce(sum(billed_amount), 0)::DECIMAL(28,2) AS billed_amount,
       coalesce(sum(allowed_amount), 0)::DECIMAL(28,2) AS allowed_amount,
       coalesce(sum(paid_amount), 0)::DECIMAL(28,2) AS paid_amount,
       coalesce(sum(member_cost_share), 0)::DECIMAL(28,2) AS member_cost_share,
       coalesce(sum(days_supply), 0)::BIGINT AS days_supply
FROM silver_pharmacy GROUP BY 1, 2""")

PMPM_BY_PAYER_MONTH = _q("""
, mm AS (SELECT payer_key, strftime(year_month_date, '%Y-%m') AS year_month, sum(member_count)::BIGINT AS member_months
         FROM fact_membership GROUP BY 1, 2),
pairs AS (SELECT payer_key, year_month FROM mm UNION SELECT payer_key, year_month FROM mart_payer_month)
SELECT p.payer_key, p.year_month, coalesce(mm.member_months, 0)::BIGINT AS member_months,
       coalesce(m.claims_cnt, 0)::BIGINT AS claims_cnt, coalesce(m.paid_amount, 0)::DECIMAL(28,2) AS paid_amount,
       CASE WHEN coalesce(mm.member_months, 0) <> 0 THEN coalesce(m.paid_amount, 0)::DOUBLE / mm.member_months END
         AS pmpm_paid,
       CASE WHEN coalesce(mm.member_months, 0) <> 0 THEN coalesce(m.claims_cnt, 0) * 1000.0 / mm.member_months END
         AS claims_per_1000
FROM pairs p LEFT JOIN mm ON mm.payer_key = p.payer_key AND mm.year_month = p.year_month
LEFT JOIN mart_payer_month m ON m.payer_key = p.payer_key AND m.year_month = p.year_month
WHERE p.payer_key IS NOT NULL AND p.year_month IS NOT NULL""".replace("\n, mm AS", ", mm AS", 1))

DQ_DUPLICATE_GRAIN = _q(f"""
SELECT * FROM (
  SELECT 'DUPLICATE_GRAIN' AS issue_type, 'claims_header' AS table_name,
         (SELECT count(*) FROM (SELECT {_t('claim_id')} FROM claim_headers WHERE NOT {_blank('claim_id')}
                                GROUP BY 1 HAVING count(*) > 1)) AS record_count, 'claim_id' AS details
  UNION ALL
  SELECT 'DUPLICATE_GRAIN', 'claims_lines',
         (SELECT count(*) FROM (SELECT claim_id, service_line_number FROM silver_lines
                                WHERE reject_reason IS NULL GROUP BY 1, 2 HAVING count(*) > 1)),
         'claim_id, service_line_number')
WHERE record_count > 0""")

RECONCILE_ROW_COUNTS = _q("""
, c AS (SELECT (SELECT count(*) FROM claim_lines) AS raw_lines, (SELECT count(*) FROM silver_lines) AS silver_lines,
               (SELECT count(*) FROM current_lines) AS cur_lines, (SELECT count(*) FROM fact_claim_line) AS fact_lines,
               (SELECT count(*) FROM claim_headers) AS raw_headers,
               (SELECT coalesce(sum(version_count), 0) FROM silver_headers) AS versions,
               (SELECT count(*) FROM header_rejects) AS rejects,
               (SELECT count(*) FROM silver_headers) AS cur_headers,
               (SELECT count(*) FROM fact_claim_header) AS fact_headers)
SELECT check_name, left_count, right_count, left_count - right_count AS difference,
       left_count = right_count AS passed
FROM (SELECT 'lines_raw_vs_clean_plus_rejects' AS check_name, raw_lines::BIGINT AS left_count,
             silver_lines::BIGINT AS right_count FROM c
      UNION ALL SELECT 'lines_current_vs_fact', cur_lines, fact_lines FROM c
      UNION ALL SELECT 'headers_raw_vs_current_plus_rejects', raw_headers, versions + rejects FROM c
      UNION ALL SELECT 'headers_current_vs_fact', cur_headers, fact_headers FROM c)""".replace("\n, c AS", ", c AS", 1))

RECONCILE_FINANCIALS = _q("""
, t AS (SELECT
  (SELECT coalesce(sum(line_charge), 0) FROM current_lines) AS s_c,
  (SELECT coalesce(sum(line_allowed), 0) FROM current_lines) AS s_a,
  (SELECT coalesce(sum(line_paid), 0) FROM current_lines) AS s_p,
  (SELECT coalesce(sum(line_charge), 0) FROM fact_claim_line) AS f_c,
  (SELECT coalesce(sum(line_allowed), 0) FROM fact_claim_line) AS f_a,
  (SELECT coalesce(sum(line_paid), 0) FROM fact_claim_line) AS f_p,
  (SELECT coalesce(sum(line_charge), 0) FROM fact_claim_line WHERE claim_id NOT IN (SELECT claim_id FROM fact_claim_header)) AS o_c,
  (SELECT coalesce(sum(line_allowed), 0) FROM fact_claim_line WHERE claim_id NOT IN (SELECT claim_id FROM fact_claim_header)) AS o_a,
  (SELECT coalesce(sum(line_paid), 0) FROM fact_claim_line WHERE claim_id NOT IN (SELECT claim_id FROM fact_claim_header)) AS o_p,
  (SELECT coalesce(sum(billed_amount), 0) FROM mart_payer_month) AS m_c,
  (SELECT coalesce(sum(line_allowed), 0) FROM mart_payer_month) AS m_a,
  (SELECT coalesce(sum(paid_amount), 0) FROM mart_payer_month) AS m_p),
r AS (SELECT 'line_charge' AS measure, s_c AS s, f_c AS f, o_c AS o, m_c AS m FROM t
      UNION ALL SELECT 'line_allowed', s_a, f_a, o_a, m_a FROM t
      UNION ALL SELECT 'line_paid', s_p, f_p, o_p, m_p FROM t)
SELECT measure, s::DECIMAL(28,2) AS silver_total, f::DECIMAL(28,2) AS fact_total, o::DECIMAL(28,2) AS orphan_total,
       m::DECIMAL(28,2) AS mart_total, (s = f AND f = m + o) AS passed FROM r""".replace("\n, t AS", ", t AS", 1))

MEMBER_CARE_EPISODES = _q(f"""
, c AS (SELECT member_id, service_from_date AS s,
               CASE WHEN service_to_date IS NOT NULL AND service_to_date >= service_from_date
                    THEN service_to_date ELSE service_from_date END AS e
        FROM silver_headers WHERE NOT {_blank('member_id')} AND service_from_date IS NOT NULL),
days AS (SELECT member_id, s, max(e) AS e, count(*) AS n FROM c GROUP BY 1, 2),
marked AS (SELECT *, CASE WHEN max(e) OVER w IS NULL OR date_diff('day', max(e) OVER w, s) > 30 THEN 1 ELSE 0 END
                     AS new_ep
           FROM days WINDOW w AS (PARTITION BY member_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (SELECT *, sum(new_ep) OVER (PARTITION BY member_id ORDER BY s
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM marked)
SELECT member_id, min(s) AS episode_start, max(e) AS episode_end, sum(n)::BIGINT AS claims,
       CAST(date_diff('day', min(s), max(e)) + 1 AS INTEGER) AS days
FROM numbered GROUP BY member_id, ep""".replace("\n, c AS", ", c AS", 1))

PROVIDER_COST_OUTLIERS = _q("""
, v AS (SELECT h.claim_id, pr.rendering_npi, pr.provider_specialty, sum(l.line_paid) AS paid
        FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id
        LEFT JOIN dim_providers pr ON pr.provider_key = h.provider_key GROUP BY 1, 2, 3),
p AS (SELECT rendering_npi, max(provider_specialty) AS provider_specialty, count(*) AS claims,
             sum(paid)::DOUBLE / count(*) AS avg_paid
      FROM v WHERE rendering_npi IS NOT NULL GROUP BY 1),
q AS (SELECT * FROM p WHERE claims >= 20 AND provider_specialty IS NOT NULL),
s AS (SELECT provider_specialty, avg(avg_paid) AS peer_mean, stddev_pop(avg_paid) AS peer_std, count(*) AS peers
      FROM q GROUP BY 1)
SELECT q.rendering_npi, q.provider_specialty, q.claims, q.avg_paid, s.peer_mean, s.peer_std,
       CASE WHEN s.peer_std <> 0 AND s.peers >= 2 THEN (q.avg_paid - s.peer_mean) / s.peer_std END AS z,
       coalesce(abs(CASE WHEN s.peer_std <> 0 AND s.peers >= 2 THEN (q.avg_paid - s.peer_mean) / s.peer_std END) > 3,
                false) AS outlier
FROM q JOIN s USING (provider_specialty)""".replace("\n, v AS", ", v AS", 1))

_GOLD_COUNTS = """
SELECT 'dim_payers' AS table_name, count(*) AS row_count FROM dim_payers
UNION ALL SELECT 'dim_members', count(*) FROM dim_members
UNION ALL SELECT 'dim_providers', count(*) FROM dim_providers
UNION ALL SELECT 'dim_diagnosis_codes', count(*) FROM dim_diagnosis_codes
UNION ALL SELECT 'dim_procedures_codes', count(*) FROM dim_procedure_codes
UNION ALL SELECT 'dim_revenue_codes', count(*) FROM dim_revenue_codes
UNION ALL SELECT 'dim_place_of_service', count(*) FROM dim_place_of_service
UNION ALL SELECT 'dim_date', date_diff('day', min(service_from_date), max(service_from_date)) + 1 FROM silver_headers
UNION ALL SELECT 'fact_claim_header', count(*) FROM fact_claim_header
UNION ALL SELECT 'fact_claim_line', count(*) FROM fact_claim_line
UNION ALL SELECT 'bridge_claim_diagnosis', count(*) FROM bridge_claim_diagnosis
UNION ALL SELECT 'fact_membership', count(*) FROM fact_membership {membership_filter}
UNION ALL SELECT 'mart_payer_month', count(*) FROM mart_payer_month
UNION ALL SELECT 'fact_claim_header_view', count(DISTINCT h.claim_id)
          FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id
UNION ALL SELECT 'fact_claim_line_view', count(*)
          FROM fact_claim_header h JOIN fact_claim_line l ON l.claim_id = h.claim_id"""

REFRESH_ALL_LAYERS = _q(_GOLD_COUNTS.format(membership_filter=""))
EXPORT_GOLD_CSV = _q(_GOLD_COUNTS.format(membership_filter="WHERE year(year_month_date) <= 2025"))

INGEST_RAW_DELIVERIES = _q("""
SELECT 'bronze-1' AS run_id, 'bronze' AS layer, source, 'bronze.' || source AS target, 'SUCCESS' AS status,
       rows_read, rows_read AS rows_written
FROM (SELECT 'claim_headers' AS source, count(*) AS rows_read FROM claim_headers
      UNION ALL SELECT 'claim_lines', count(*) FROM claim_lines
      UNION ALL SELECT 'claim_diagnoses', count(*) FROM claim_diagnoses
      UNION ALL SELECT 'enrollments', count(*) FROM enrollments
      UNION ALL SELECT 'providers', count(*) FROM providers
      UNION ALL SELECT 'pharmacy_claims', count(*) FROM pharmacy_claims)""")

READ_LAYER_TABLE = _q("""
SELECT *, 'bronze-1' AS run_id, TIMESTAMP '2026-01-01 00:00:00' AS ingestion_timestamp FROM claim_lines""")

APPEND_EVOLVING_SCHEMA = _q("""
SELECT claim_id, member_id, claim_type, payer_type, NULL::VARCHAR AS ndc, NULL::VARCHAR AS fill_date,
       service_from_date, source_file, received_at FROM claim_headers
UNION ALL
SELECT claim_id, member_id, claim_type, payer_type, ndc, fill_date, NULL::VARCHAR, source_file, received_at
FROM pharmacy_claims""")

WRITE_PARTITIONED_BY_BATCH = _q("""
SELECT * FROM claim_lines WHERE source_file = (
  SELECT source_file FROM claim_lines ORDER BY received_at DESC, source_file DESC LIMIT 1)""")

READMISSIONS_BY_PAYER_MONTH = _q(f"""
, adm AS (SELECT member_id, payer_type, service_from_date AS s,
                 CASE WHEN service_to_date IS NOT NULL AND service_to_date >= service_from_date
                      THEN service_to_date ELSE service_from_date END AS e
          FROM silver_headers
          WHERE upper(trim(claim_type, ' ')) = 'I' AND NOT {_blank('member_id')} AND service_from_date IS NOT NULL)
SELECT payer_type, strftime(s, '%Y-%m') AS year_month, count(*) AS admissions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM adm b WHERE b.member_id = a.member_id
                                      AND b.s > a.e AND b.s <= a.e + INTERVAL 30 DAY)) AS readmissions,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM adm b WHERE b.member_id = a.member_id
                                       AND b.s > a.e AND b.s <= a.e + INTERVAL 30 DAY)))::DOUBLE / count(*)
         AS readmission_rate
FROM adm a GROUP BY 1, 2""".replace("\n, adm AS", ", adm AS", 1))

RECENT_QUALITY_ISSUES = """
SELECT source_file AS gold_run_id, max(received_at) AS issue_timestamp, 'DUPLICATE_GRAIN' AS issue_type,
       'claims_header' AS table_name, count(*) AS record_count, 'claim_id' AS details
FROM (SELECT source_file, trim(claim_id) AS id, max(received_at) AS received_at FROM claim_headers
      WHERE trim(claim_id) <> '' GROUP BY ALL HAVING count(*) > 1)
GROUP BY source_file ORDER BY issue_timestamp DESC, gold_run_id LIMIT 50"""


GOLD_DIM_MEMBERS_HISTORY = _q(f"""
, told AS (
  SELECT member_id, received_at, upper(gender) AS gender, birth_date, upper(state) AS state, zip3, upper(payer_type) AS payer_type
  FROM silver_enrollments WHERE NOT {_blank('member_id')}
  QUALIFY row_number() OVER (PARTITION BY member_id, received_at ORDER BY eligibility_start_date DESC NULLS LAST,
    upper(gender) NULLS LAST, birth_date NULLS LAST, upper(state) NULLS LAST, zip3 NULLS LAST, upper(payer_type) NULLS LAST) = 1)
, opened AS (
  SELECT * FROM told WINDOW m AS (PARTITION BY member_id ORDER BY received_at)
  QUALIFY row_number() OVER m = 1 OR gender IS DISTINCT FROM lag(gender) OVER m OR birth_date IS DISTINCT FROM lag(birth_date) OVER m
    OR state IS DISTINCT FROM lag(state) OVER m OR zip3 IS DISTINCT FROM lag(zip3) OVER m
    OR payer_type IS DISTINCT FROM lag(payer_type) OVER m)
SELECT member_id, CAST(row_number() OVER m AS INTEGER) AS version, gender, birth_date, state, zip3, payer_type,
       received_at AS valid_from, lead(received_at) OVER m AS valid_to, lead(received_at) OVER m IS NULL AS is_current
FROM opened WINDOW m AS (PARTITION BY member_id ORDER BY received_at)""".replace("\n, told AS", ", told AS", 1))

_RATE = """CASE h.payer_type WHEN 'Medicaid' THEN 0.60 WHEN 'Medicare' THEN 0.75 WHEN 'Commercial' THEN 0.85
  WHEN 'Medicare Supplement' THEN 0.80 WHEN 'Unspecified' THEN 0.65 ELSE 0.70 END"""

ADJUDICATE_CLAIMS = _q(f"""
, billed AS (
  SELECT l.*, h.claim_id AS header, h.member_id, h.rendering_npi, h.service_from_date, h.payer_type,
         round(l.line_charge * {_RATE}, 2)::DECIMAL(18,2) AS allowed
  FROM current_lines l LEFT JOIN silver_headers h ON h.claim_id = l.claim_id)
, first_claims AS (
  SELECT member_id, rendering_npi, service_from_date, procedure_code, min(claim_id) AS first_claim FROM billed
  WHERE NOT {_blank('member_id')} AND NOT {_blank('rendering_npi')} AND NOT {_blank('procedure_code')}
    AND service_from_date IS NOT NULL GROUP BY 1, 2, 3, 4)
, decided AS (
  SELECT b.*, CASE
    WHEN header IS NULL THEN 'NO_HEADER'
    WHEN {_blank('b.member_id')} OR b.service_from_date IS NULL THEN 'INCOMPLETE'
    WHEN NOT EXISTS (SELECT 1 FROM silver_enrollments e WHERE e.member_id = b.member_id
                     AND e.eligibility_start_date <= b.service_from_date
                     AND coalesce(e.eligibility_end_date, b.service_from_date) >= b.service_from_date) THEN 'NOT_COVERED'
    WHEN b.procedure_code IS NULL OR b.procedure_code NOT IN (SELECT procedure_code FROM dim_procedure_codes) THEN 'UNKNOWN_PROCEDURE'
    WHEN coalesce(line_charge, 0) <= 0 THEN 'NO_CHARGE'
    WHEN b.claim_id > f.first_claim THEN 'DUPLICATE' END AS reason
  FROM billed b LEFT JOIN first_claims f ON f.member_id = b.member_id AND f.rendering_npi = b.rendering_npi
    AND f.service_from_date = b.service_from_date AND f.procedure_code = b.procedure_code)
SELECT claim_id, service_line_number, CASE WHEN reason IS NULL THEN 'PAY' ELSE 'DENY' END AS decision, reason,
       CASE WHEN reason IS NULL THEN allowed ELSE 0 END::DECIMAL(18,2) AS adjudicated_paid, line_paid AS payer_paid,
       (CASE WHEN reason IS NULL THEN allowed ELSE 0 END - line_paid)::DECIMAL(19,2) AS difference
FROM decided""".replace("\n, billed AS", ", billed AS", 1))

TIMELY_FILING_DENIALS = _q(f"""
, notices AS (
  SELECT {_t('claim_id')} AS claim_id, {_int('service_line_number')} AS n, upper({_t('denial_code')}) AS denial_code FROM line_denials
  QUALIFY row_number() OVER (PARTITION BY {_t('claim_id')}, {_int('service_line_number')}
                             ORDER BY received_at DESC, upper({_t('denial_code')}) DESC NULLS LAST) = 1)
, arrivals AS (SELECT claim_id, service_line_number, min(received_at)::DATE AS arrived_on FROM silver_lines GROUP BY 1, 2)
, late AS (
  SELECT l.claim_id, l.service_line_number, h.payer_type, h.service_from_date, a.arrived_on,
         CAST(a.arrived_on - h.service_from_date AS INTEGER) AS lag_days,
         CASE upper({_t('h.payer_type')}) WHEN 'COMMERCIAL' THEN 90 WHEN 'MEDICAID' THEN 180 WHEN 'UNSPECIFIED' THEN 180
              WHEN 'MEDICARE' THEN 365 WHEN 'MEDICARE SUPPLEMENT' THEN 365 END AS limit_days,
         d.denial_code, l.line_charge, coalesce(l.line_paid > 0, false) AS overturned
  FROM current_lines l JOIN silver_headers h ON h.claim_id = l.claim_id
  JOIN arrivals a ON a.claim_id = l.claim_id AND a.service_line_number = l.service_line_number
  JOIN notices d ON d.claim_id = l.claim_id AND d.n = l.service_line_number)
SELECT * FROM late WHERE lag_days > limit_days""".replace("\n, notices AS", ", notices AS", 1))

LATE_CLAIMS_RESERVE = _q(f"""
, dated AS (
  SELECT p.payer_key, strftime(h.service_from_date, '%Y-%m') AS year_month,
         date_diff('month', h.service_from_date, {_HORIZON}) AS month_age,
         greatest(date_diff('month', h.service_from_date, a.arrived), 0) AS age, a.arrived <= {_HORIZON} AS known,
         coalesce(l.line_paid, 0) AS paid
  FROM current_lines l JOIN silver_headers h ON h.claim_id = l.claim_id JOIN payer_lookup p ON p.payer_type = h.payer_type
  JOIN (SELECT claim_id, service_line_number, min(received_at)::DATE AS arrived FROM silver_lines GROUP BY 1, 2) a
    ON a.claim_id = l.claim_id AND a.service_line_number IS NOT DISTINCT FROM l.service_line_number
  WHERE h.service_from_date <= {_HORIZON})
, months AS (
  SELECT payer_key, year_month, month_age, coalesce(sum(paid) FILTER (WHERE known), 0) AS paid_known,
         coalesce(sum(paid) FILTER (WHERE NOT known), 0) AS paid_later FROM dated GROUP BY 1, 2, 3)
, triangle AS (
  SELECT m.payer_key, m.year_month, m.month_age, a.age,
         coalesce((SELECT sum(d.paid) FROM dated d WHERE d.known AND d.payer_key = m.payer_key AND d.year_month = m.year_month
                   AND d.age <= a.age), 0) AS upto
  FROM months m, LATERAL (SELECT unnest(range(0, m.month_age + 1)) AS age) a)
, growth AS (
  SELECT a.payer_key, a.age, CASE WHEN sum(a.upto) = 0 THEN 1 ELSE sum(b.upto)::DOUBLE / sum(a.upto)::DOUBLE END AS factor
  FROM triangle a JOIN triangle b ON b.payer_key = a.payer_key AND b.year_month = a.year_month AND b.age = a.age + 1 GROUP BY 1, 2)
, expected AS (
  SELECT m.*, paid_known::DOUBLE * coalesce((SELECT product(factor) FROM growth g WHERE g.payer_key = m.payer_key AND g.age >= m.month_age), 1)
    AS paid_expected FROM months m)
SELECT payer_key, year_month, CAST(month_age AS INTEGER) AS age, paid_known::DECIMAL(28,2) AS paid_known, paid_expected,
       paid_expected - paid_known::DOUBLE AS reserve, paid_later::DECIMAL(28,2) AS paid_later
FROM expected""".replace("\n, dated AS", ", dated AS", 1))

_UNMATCHED = """
SELECT '{field}' AS field, v.value, any_value(v.rows) AS rows, count(DISTINCT k.code) AS candidates,
       CASE WHEN count(DISTINCT k.code) = 1 THEN min(k.code) END AS proposed_code
FROM (SELECT {column} AS value, count(*) AS rows FROM {source} WHERE NOT {blank} GROUP BY 1) v
LEFT JOIN (SELECT {column} AS code FROM {known}) k ON {match}
WHERE v.value NOT IN (SELECT {column} FROM {known}) GROUP BY v.value"""


def _unmatched(column: str, source: str, known: str, match: str) -> str:
    return _UNMATCHED.format(field=column, column=column, source=source, known=known, match=match, blank=_blank(column))


REPAIR_UNMATCHED_CODES = _q(" UNION ALL ".join([
    _unmatched("diagnosis_code", "silver_diagnoses", "dim_diagnosis_codes", "replace(v.value, '.', '') = replace(k.code, '.', '')"),
    _unmatched("revenue_code", "current_lines", "dim_revenue_codes", "ltrim(v.value, '0') = ltrim(k.code, '0')"),
    _unmatched("rendering_npi", "silver_headers", "dim_providers", "substr(v.value, 2) = k.code OR v.value = substr(k.code, 2)"),
]))


def _profile(table: str, source: str, text: tuple[str, ...], other: tuple[str, ...] = ()) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({v}) AS filled, "
        f"count(DISTINCT {v}) AS distinct_values, {f'max(length({v}))' if c in text else 'NULL'}::INTEGER AS longest FROM {source}"
        for c in (*text, *other) for v in [_t(c) if c in text else c])


SILVER_REFERENCE_TABLES = _q(" UNION ALL ".join([
    _profile("providers", "providers", ("rendering_npi", "billing_npi", "provider_name", "provider_specialty", "taxonomies")),
    _profile("payers", "payers", ("payer_name",), ("payer_id",)),
    _profile("ref_icd10_diagnosis", "diagnosis_codes", ("diagnosis_code", "short_description", "long_description")),
    _profile("ref_hcpcs", "procedure_codes", ("hcpc", "long_description", "short_description", "coverage_status_code")),
    _profile("ref_revenue_codes", "revenue_codes", ("revenue_code", "description")),
    _profile("ref_place_of_service", "place_codes",
             ("Place_of_Service_Code", "Place_of_Service_Name", "Place_of_Service_Description")),
    _profile("membership_month", "member_months", ("member_id", "payer_type"),
             ("eligibility_start_date", "eligibility_end_date", "enroll_year", "year", "Date_ID", "member_count")),
]))
