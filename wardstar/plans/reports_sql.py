"""Expected-result SQL (DuckDB dialect) for the operational reports, written
independently of the DataFrame code; the test suite compares the two over
the same Parquet tables."""

from wardstar.operators.facts_sql import STAR_CTES

_RATE = "CAST(CAST(({num} * 20000 + {den}) // (2 * {den}) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2))"

READMISSION_RATE_BY_AGE_GROUP_SQL = "WITH " + STAR_CTES + """,
aged AS (
  SELECT patient_key,
         CASE WHEN date_of_birth IS NULL THEN NULL ELSE
           (2023 - year(date_of_birth))
           + CASE WHEN 2023 - year(date_of_birth) > 0
                   AND 101 < month(date_of_birth) * 100 + day(date_of_birth) THEN -1
                  WHEN 2023 - year(date_of_birth) < 0
                   AND 101 > month(date_of_birth) * 100 + day(date_of_birth) THEN 1
                  ELSE 0 END
         END AS age
  FROM dim_patient
),
banded AS (
  SELECT patient_key,
         CASE WHEN age <= 17 THEN '0-17' WHEN age <= 35 THEN '18-35'
              WHEN age <= 55 THEN '36-55' WHEN age <= 70 THEN '56-70' ELSE '70+' END AS age_group
  FROM aged
),
per_band AS (
  SELECT b.age_group, COUNT(*) AS discharges,
         COUNT(*) FILTER (WHERE f.is_readmission) AS readmissions
  FROM fact_encounters f JOIN banded b ON b.patient_key = f.patient_key
  WHERE f.is_inpatient AND f.discharge_date IS NOT NULL
  GROUP BY 1
)
SELECT age_group, discharges, readmissions, """ + _RATE.format(num="readmissions", den="discharges") + """ AS rate_pct
FROM per_band
"""

READMISSION_RATE_BY_MONTH_SQL = "WITH " + STAR_CTES + """,
per_month AS (
  SELECT strftime(p.encounter_date, '%Y-%m') AS month, COUNT(*) AS stays,
         COUNT(*) FILTER (WHERE r.days_since_last_discharge <= 30) AS readmissions
  FROM previous_stay p JOIN readmission r ON r.encounter_id = p.encounter_id
  GROUP BY 1
)
SELECT month, stays, readmissions, """ + _RATE.format(num="readmissions", den="stays") + """ AS rate_pct
FROM per_month
"""

LENGTH_OF_STAY_BY_SPECIALTY_SQL = "WITH " + STAR_CTES + """
SELECT specialty_name, COUNT(*) AS stays,
       AVG(CAST(length_of_stay_days AS DOUBLE)) AS avg_los_days,
       MIN(length_of_stay_days) AS min_los_days,
       MAX(length_of_stay_days) AS max_los_days
FROM fact_encounters
WHERE is_inpatient AND discharge_date IS NOT NULL
GROUP BY 1
"""

DAILY_INPATIENT_CENSUS_SQL = """
WITH stays AS (
  SELECT department_id, encounter_date, discharge_date
  FROM encounters
  WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL
    AND department_id IS NOT NULL AND patient_id IS NOT NULL
    AND encounter_date IS NOT NULL AND discharge_date >= encounter_date
),
days AS (
  SELECT department_id,
         CAST(unnest(generate_series(CAST(encounter_date AS DATE) + 1,
                                     CAST(discharge_date AS DATE), INTERVAL 1 DAY)) AS DATE)
           AS census_date
  FROM stays
  WHERE CAST(encounter_date AS DATE) + 1 <= CAST(discharge_date AS DATE)
),
census AS (
  SELECT department_id, census_date, COUNT(*) AS census FROM days GROUP BY 1, 2
)
SELECT c.department_id, c.census_date, c.census, d.capacity,
       CASE WHEN d.capacity IS NULL THEN NULL ELSE c.census > d.capacity END AS over_capacity
FROM census c LEFT JOIN departments d ON d.department_id = c.department_id
"""

REVENUE_BY_DEPARTMENT_MONTH_SQL = """
SELECT e.department_id, strftime(b.claim_date, '%Y-%m') AS claim_month,
       COUNT(*) AS claims,
       CAST(COALESCE(SUM(b.claim_amount), 0) AS DECIMAL(22,2)) AS claimed,
       CAST(COALESCE(SUM(b.allowed_amount), 0) AS DECIMAL(22,2)) AS allowed
FROM billing b JOIN encounters e ON e.encounter_id = b.encounter_id
GROUP BY 1, 2
"""

DIAGNOSIS_PREVALENCE_BY_MONTH_SQL = """
SELECT strftime(e.encounter_date, '%Y-%m') AS month,
       upper(trim(d.icd10_code)) AS icd10_code,
       COUNT(DISTINCT e.encounter_id) AS encounters,
       COUNT(DISTINCT e.patient_id) AS patients
FROM encounter_diagnoses ed
JOIN encounters e ON e.encounter_id = ed.encounter_id
JOIN diagnoses d ON d.diagnosis_id = ed.diagnosis_id
WHERE e.encounter_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_DIAGNOSES_BY_SPECIALTY_SQL = """
WITH counts AS (
  SELECT s.specialty_name, d.icd10_code, COUNT(DISTINCT e.encounter_id) AS encounters
  FROM encounters e
  JOIN providers p ON p.provider_id = e.provider_id
  JOIN specialties s ON s.specialty_id = p.specialty_id
  JOIN encounter_diagnoses ed ON ed.encounter_id = e.encounter_id
  JOIN diagnoses d ON d.diagnosis_id = ed.diagnosis_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT specialty_name, icd10_code, encounters,
         CAST(ROW_NUMBER() OVER (PARTITION BY specialty_name
                                 ORDER BY encounters DESC, icd10_code ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts
)
SELECT specialty_name, rank, icd10_code, encounters FROM ranked WHERE rank <= 10
"""

PATIENT_UTILIZATION_SUMMARY_SQL = "WITH " + STAR_CTES + """,
allowed AS (
  SELECT encounter_id, SUM(allowed_amount) AS allowed FROM billing GROUP BY 1
)
SELECT e.patient_id,
       COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE e.encounter_type = 'Inpatient' AND e.discharge_date IS NOT NULL)
         AS inpatient_stays,
       COUNT(*) FILTER (WHERE r.days_since_last_discharge <= 30) AS readmissions,
       MIN(e.encounter_date) AS first_visit,
       MAX(e.encounter_date) AS last_visit,
       CAST(COALESCE(SUM(a.allowed), 0) AS DECIMAL(22,2)) AS total_allowed
FROM encounters e
LEFT JOIN readmission r ON r.encounter_id = e.encounter_id
LEFT JOIN allowed a ON a.encounter_id = e.encounter_id
WHERE e.patient_id IS NOT NULL
GROUP BY 1
"""

CLAIM_STATUS_BY_MONTH_SQL = """
WITH per_status AS (
  SELECT strftime(claim_date, '%Y-%m') AS claim_month, lower(trim(claim_status)) AS claim_status,
         COUNT(*) AS claims,
         CAST(COALESCE(SUM(claim_amount), 0) AS DECIMAL(22,2)) AS claimed,
         CAST(COALESCE(SUM(allowed_amount), 0) AS DECIMAL(22,2)) AS allowed
  FROM billing GROUP BY 1, 2
),
months AS (SELECT claim_month, SUM(claims) AS n FROM per_status GROUP BY 1)
SELECT p.claim_month, p.claim_status, p.claims, p.claimed, p.allowed,
       """ + _RATE.format(num="p.claims", den="m.n") + """ AS share_pct
FROM per_status p JOIN months m ON p.claim_month IS NOT DISTINCT FROM m.claim_month
"""
