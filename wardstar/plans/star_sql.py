"""Expected-result SQL (DuckDB dialect) for the star-form questions, over the fact
and bridges that ``operators.facts_sql`` defines. Ratios are rounded half up
once, in integer arithmetic."""

from wardstar.operators.facts_sql import STAR_CTES

MONTHLY_ENCOUNTERS_STAR_SQL = "WITH " + STAR_CTES + """
SELECT encounter_year, encounter_month, encounter_month_name, specialty_name,
       encounter_type_name,
       COUNT(*) AS total_encounters,
       COUNT(DISTINCT patient_key) AS unique_patients
FROM fact_encounters
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
"""

TOP_CODE_PAIRS_STAR_SQL = "WITH " + STAR_CTES + """,
bridge_dx AS (
  SELECT DISTINCT ed.encounter_id, ed.diagnosis_id, ed.diagnosis_sequence
  FROM encounter_diagnoses ed
  WHERE ed.encounter_id IN (SELECT encounter_id FROM fact_encounters)
    AND ed.diagnosis_id IN (SELECT diagnosis_id FROM dim_diagnosis)
),
bridge_px AS (
  SELECT DISTINCT ep.encounter_id, ep.procedure_id, ep.procedure_date
  FROM encounter_procedures ep
  WHERE ep.encounter_id IN (SELECT encounter_id FROM fact_encounters)
    AND ep.procedure_id IN (SELECT procedure_id FROM dim_procedure)
)
SELECT d.icd10_code, d.icd10_description, p.cpt_code, p.cpt_description,
       COUNT(DISTINCT bd.encounter_id) AS encounter_count
FROM bridge_dx bd
JOIN bridge_px bp ON bd.encounter_id = bp.encounter_id
JOIN dim_diagnosis d ON d.diagnosis_id = bd.diagnosis_id
JOIN dim_procedure p ON p.procedure_id = bp.procedure_id
GROUP BY 1, 2, 3, 4
ORDER BY encounter_count DESC, icd10_code NULLS FIRST, cpt_code NULLS FIRST,
         icd10_description NULLS FIRST, cpt_description NULLS FIRST
LIMIT 20
"""

READMISSION_RATE_STAR_SQL = "WITH " + STAR_CTES + """,
per_specialty AS (
  SELECT specialty_name,
         COUNT(*) AS total_inpatient_discharges,
         COUNT(*) FILTER (WHERE is_readmission) AS readmission_count
  FROM fact_encounters
  WHERE is_inpatient AND discharge_date IS NOT NULL
  GROUP BY 1
)
SELECT specialty_name, total_inpatient_discharges, readmission_count,
       CAST(CAST((readmission_count * 20000 + total_inpatient_discharges)
                 // (2 * total_inpatient_discharges) AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS readmission_rate_pct
FROM per_specialty
ORDER BY readmission_rate_pct DESC
"""

REVENUE_STAR_SQL = "WITH " + STAR_CTES + """,
per_group AS (
  SELECT encounter_year, encounter_month, encounter_month_name, specialty_name,
         COUNT(*) AS encounter_count,
         CAST(SUM(total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM fact_encounters
  GROUP BY 1, 2, 3, 4
)
SELECT encounter_year, encounter_month, encounter_month_name, specialty_name,
       encounter_count, total_revenue,
       CAST(SIGN(total_revenue)
            * CAST((CAST(ABS(total_revenue) * 100 AS HUGEINT) * 20000 + encounter_count)
                   // (2 * encounter_count) AS DECIMAL(38,0)) / 1000000
            AS DECIMAL(16,6)) AS avg_revenue_per_encounter
FROM per_group
ORDER BY encounter_year NULLS FIRST, encounter_month NULLS FIRST, total_revenue DESC
"""
