"""Expected-result SQL (DuckDB dialect) for the data-quality checks, the change
capture and the full-load dimensions, written independently of the DataFrame
code; the test suite compares the two over the same Parquet tables."""

from wardstar.operators.facts_sql import STAR_CTES

NEGATIVE_AMOUNTS_SQL = "WITH " + STAR_CTES + """
SELECT encounter_id, total_allowed_amount FROM fact_encounters WHERE total_allowed_amount < 0
"""

DISCHARGE_BEFORE_ADMISSION_SQL = "WITH " + STAR_CTES + """
SELECT encounter_id, encounter_date, discharge_date
FROM fact_encounters WHERE discharge_date < encounter_date
"""

STAR_RECONCILIATION_SQL = "WITH " + STAR_CTES + """,
src AS (
  SELECT strftime(e.encounter_date, '%Y-%m') AS encounter_month,
         COUNT(*) AS source_encounters,
         SUM((SELECT SUM(b.allowed_amount) FROM billing b WHERE b.encounter_id = e.encounter_id))
           AS source_allowed
  FROM encounters e WHERE e.encounter_date IS NOT NULL GROUP BY 1
),
wh AS (
  SELECT strftime(encounter_date, '%Y-%m') AS encounter_month, COUNT(*) AS fact_encounters,
         SUM(total_allowed_amount) AS fact_allowed
  FROM fact_encounters GROUP BY 1
)
SELECT s.encounter_month, s.source_encounters,
       CAST(COALESCE(w.fact_encounters, 0) AS BIGINT) AS fact_encounters,
       CAST(COALESCE(s.source_allowed, 0) AS DECIMAL(22,2)) AS source_allowed,
       CAST(COALESCE(w.fact_allowed, 0) AS DECIMAL(22,2)) AS fact_allowed,
       CAST(s.source_encounters - COALESCE(w.fact_encounters, 0) AS BIGINT) AS dropped
FROM src s LEFT JOIN wh w ON w.encounter_month = s.encounter_month
"""

MISSING_DATA_TRIAGE_SQL = """
WITH accepted AS (
  SELECT e.encounter_id
  FROM encounters e
  JOIN providers p ON e.provider_id = p.provider_id
  WHERE e.encounter_date IS NOT NULL AND e.encounter_type IS NOT NULL
    AND EXISTS (SELECT 1 FROM patients x WHERE x.patient_id = e.patient_id)
    AND EXISTS (SELECT 1 FROM specialties s WHERE s.specialty_id = p.specialty_id)
    AND EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
)
SELECT e.encounter_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM patients x WHERE x.patient_id = e.patient_id)
              THEN 'skipped_unknown_patient'
            WHEN e.encounter_id NOT IN (SELECT encounter_id FROM accepted)
              THEN 'skipped_missing_reference'
            ELSE 'loaded' END AS disposition,
       e.encounter_id IN (SELECT encounter_id FROM accepted)
         AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.encounter_id = e.encounter_id)
         AS needs_review,
       e.encounter_id IN (SELECT encounter_id FROM accepted) AND e.discharge_date IS NULL AS is_open
FROM encounters e
"""

CHANGED_PATIENTS_SINCE_SQL = """
SELECT * FROM patient_updates WHERE updated_date >= DATE '2024-01-01'
"""

CHANGED_ENCOUNTERS_SINCE_SQL = """
SELECT * FROM encounters
WHERE updated_date >= DATE '2025-01-01' OR encounter_date >= TIMESTAMP '2025-01-01 00:00:00'
"""

DIM_SPECIALTY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY specialty_id) AS specialty_key,
       specialty_id, specialty_name, specialty_code
FROM specialties
"""

DIM_DEPARTMENT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY department_id) AS department_key,
       department_id, department_name, floor, capacity
FROM departments
"""

DIM_ENCOUNTER_TYPE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY encounter_type) AS encounter_type_key,
       encounter_type AS encounter_type_name
FROM (SELECT DISTINCT encounter_type FROM encounters WHERE encounter_type IS NOT NULL)
"""

DIM_DIAGNOSIS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY diagnosis_id) AS diagnosis_key,
       diagnosis_id, icd10_code, icd10_description
FROM diagnoses WHERE icd10_code IS NOT NULL
"""

DIM_PROCEDURE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY procedure_id) AS procedure_key,
       procedure_id, cpt_code, cpt_description
FROM procedures WHERE cpt_code IS NOT NULL
"""

DIM_PATIENT_SQL = """
WITH aged AS (
  SELECT *,
         CAST(CASE WHEN date_of_birth IS NULL THEN NULL ELSE
           (2023 - year(date_of_birth))
           + CASE WHEN 101 < month(date_of_birth) * 100 + day(date_of_birth) THEN -1
                  ELSE 0 END
         END AS INTEGER) AS age
  FROM patients
)
SELECT ROW_NUMBER() OVER (ORDER BY patient_id) AS patient_key,
       patient_id, first_name, last_name, gender, date_of_birth, age,
       CASE WHEN age <= 17 THEN '0-17' WHEN age <= 35 THEN '18-35'
            WHEN age <= 55 THEN '36-55' WHEN age <= 70 THEN '56-70' ELSE '70+' END AS age_group,
       mrn, DATE '2023-01-01' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date,
       TRUE AS is_current
FROM aged
"""

DIM_PROVIDER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY p.provider_id) AS provider_key,
       p.provider_id, p.first_name, p.last_name, p.credential,
       concat_ws(' ', p.first_name, p.last_name, p.credential) AS full_name,
       p.specialty_id, s.specialty_name, s.specialty_code,
       p.department_id, d.department_name,
       DATE '2023-01-01' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date,
       TRUE AS is_current
FROM providers p
LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
LEFT JOIN departments d ON d.department_id = p.department_id
"""

SURROGATE_KEY_ASSIGNMENT_SQL = """
SELECT patient_id, 1000 + ROW_NUMBER() OVER (ORDER BY patient_id) AS patient_key FROM patients
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_of_week,
       CAST(isodow(d) AS INTEGER) AS day_of_week_number,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       isodow(d) >= 6 AS is_weekend
FROM (
  SELECT unnest(generate_series(
           make_date(CAST(year(least(MIN(encounter_date), MIN(discharge_date))) AS BIGINT), 1, 1),
           make_date(CAST(year(greatest(MAX(encounter_date), MAX(discharge_date))) AS BIGINT), 12, 31),
           INTERVAL 1 DAY)) AS d
  FROM encounters
)
"""

SOURCE_CONSTRAINT_AUDIT_SQL = """
WITH pk AS (
  SELECT 'patients' AS t, 'patient_id' AS c, patient_id AS v FROM patients
  UNION ALL SELECT 'specialties', 'specialty_id', specialty_id FROM specialties
  UNION ALL SELECT 'departments', 'department_id', department_id FROM departments
  UNION ALL SELECT 'providers', 'provider_id', provider_id FROM providers
  UNION ALL SELECT 'encounters', 'encounter_id', encounter_id FROM encounters
  UNION ALL SELECT 'diagnoses', 'diagnosis_id', diagnosis_id FROM diagnoses
  UNION ALL SELECT 'encounter_diagnoses', 'encounter_diagnosis_id', encounter_diagnosis_id FROM encounter_diagnoses
  UNION ALL SELECT 'procedures', 'procedure_id', procedure_id FROM procedures
  UNION ALL SELECT 'encounter_procedures', 'encounter_procedure_id', encounter_procedure_id FROM encounter_procedures
  UNION ALL SELECT 'billing', 'billing_id', billing_id FROM billing
),
pk_counts AS (SELECT t, c, v, COUNT(*) AS n FROM pk GROUP BY t, c, v),
pk_rule AS (
  SELECT t AS table_name, c AS column_name, 'primary_key' AS rule,
         CAST(SUM(CASE WHEN v IS NULL OR n > 1 THEN n ELSE 0 END) AS BIGINT) AS violations
  FROM pk_counts GROUP BY t, c
),
mrn_rule AS (
  SELECT 'patients' AS table_name, 'mrn' AS column_name, 'unique' AS rule,
         CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations
  FROM (SELECT COUNT(*) AS n FROM patients WHERE mrn IS NOT NULL GROUP BY mrn HAVING COUNT(*) > 1)
),
texts AS (
  SELECT 'patients' AS t, 'first_name' AS c, first_name AS v, 100 AS lim FROM patients
  UNION ALL SELECT 'patients', 'last_name', last_name, 100 FROM patients
  UNION ALL SELECT 'patients', 'gender', gender, 1 FROM patients
  UNION ALL SELECT 'patients', 'mrn', mrn, 20 FROM patients
  UNION ALL SELECT 'specialties', 'specialty_name', specialty_name, 100 FROM specialties
  UNION ALL SELECT 'specialties', 'specialty_code', specialty_code, 10 FROM specialties
  UNION ALL SELECT 'departments', 'department_name', department_name, 100 FROM departments
  UNION ALL SELECT 'providers', 'first_name', first_name, 100 FROM providers
  UNION ALL SELECT 'providers', 'last_name', last_name, 100 FROM providers
  UNION ALL SELECT 'providers', 'credential', credential, 20 FROM providers
  UNION ALL SELECT 'encounters', 'encounter_type', encounter_type, 50 FROM encounters
  UNION ALL SELECT 'diagnoses', 'icd10_code', icd10_code, 10 FROM diagnoses
  UNION ALL SELECT 'diagnoses', 'icd10_description', icd10_description, 200 FROM diagnoses
  UNION ALL SELECT 'procedures', 'cpt_code', cpt_code, 10 FROM procedures
  UNION ALL SELECT 'procedures', 'cpt_description', cpt_description, 200 FROM procedures
  UNION ALL SELECT 'billing', 'claim_status', claim_status, 50 FROM billing
),
length_rule AS (
  SELECT t AS table_name, c AS column_name, 'length' AS rule,
         CAST(COUNT(*) FILTER (WHERE length(v) > lim) AS BIGINT) AS violations
  FROM texts GROUP BY t, c
),
fk_rule AS (
  SELECT 'providers' AS table_name, 'specialty_id' AS column_name, 'foreign_key' AS rule,
         COUNT(*) AS violations FROM providers x
  WHERE specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
  UNION ALL SELECT 'providers', 'department_id', 'foreign_key', COUNT(*) FROM providers
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'encounters', 'patient_id', 'foreign_key', COUNT(*) FROM encounters
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'encounters', 'provider_id', 'foreign_key', COUNT(*) FROM encounters
  WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
  UNION ALL SELECT 'encounters', 'department_id', 'foreign_key', COUNT(*) FROM encounters
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'encounter_diagnoses', 'encounter_id', 'foreign_key', COUNT(*) FROM encounter_diagnoses
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
  UNION ALL SELECT 'encounter_diagnoses', 'diagnosis_id', 'foreign_key', COUNT(*) FROM encounter_diagnoses
  WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL)
  UNION ALL SELECT 'encounter_procedures', 'encounter_id', 'foreign_key', COUNT(*) FROM encounter_procedures
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
  UNION ALL SELECT 'encounter_procedures', 'procedure_id', 'foreign_key', COUNT(*) FROM encounter_procedures
  WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL)
  UNION ALL SELECT 'billing', 'encounter_id', 'foreign_key', COUNT(*) FROM billing
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
),
rules AS (
  SELECT * FROM pk_rule UNION ALL SELECT * FROM mrn_rule
  UNION ALL SELECT * FROM length_rule UNION ALL SELECT * FROM fk_rule
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations
FROM rules WHERE violations > 0
"""
