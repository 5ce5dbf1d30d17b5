"""DuckDB SQL that states what the claims warehouse queries return.

Each constant is an independent formulation of one query over the curated
tables registered as views under their own names (claims, organizations,
claim_items, encounters, conditions).  Tests run them in DuckDB and compare
the results with the Spark operators as multisets.
"""

# The claim-item fact: claims x provider x lines (with encounters) x diagnosis
# codings x insurances, every match multiplying rows.
FACT_CLAIM_ITEM = """
WITH diag AS (
  SELECT claim_id, patient_id, provider_reference_id, claim_type_info, total_value, all_insurances,
         unnest(CASE WHEN len(diagnoses) > 0 THEN diagnoses ELSE [NULL] END) AS dg
  FROM claims
), diag_cond AS (
  SELECT d.*, k.condition_id, k.code, k.code_system, k.codings, k.code_text,
         k.category, k.category_code, k.category_codings
  FROM diag d LEFT JOIN conditions k ON k.condition_id = d.dg.diagnosis
), diag_coding AS (
  SELECT *, unnest(CASE WHEN len(codings) > 0 THEN codings ELSE [NULL] END) AS cg FROM diag_cond
), lines AS (
  SELECT i.*, e.encounter_class
  FROM claim_items i LEFT JOIN encounters e ON e.encounter_id = i.encounter
), joined AS (
  SELECT c.*, o.organization_id, o.organization_name, o.organization_type,
         l.item_sequence, l.item_type, l.item_code, l.item_display, l.service_start, l.service_end,
         l.net_value, l.net_currency, l.encounter, l.encounter_class
  FROM diag_coding c
  LEFT JOIN organizations o ON o.organization_id = c.provider_reference_id
  LEFT JOIN lines l ON l.claim_id = c.claim_id
), fanned AS (
  SELECT *, unnest(CASE WHEN len(all_insurances) > 0 THEN all_insurances ELSE [NULL] END) AS ins
  FROM joined
)
SELECT claim_id, patient_id, provider_reference_id AS provider_id, organization_id, organization_name,
       organization_type, item_sequence, item_type, item_code, item_display AS item_description,
       claim_type_info, condition_id, code, code_system, codings, code_text, category, category_code,
       category_codings, cg.display AS diagnosis_text,
       CASE WHEN regexp_matches(service_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(service_start AS DATE)
            WHEN regexp_matches(service_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(timezone('UTC', try_cast(service_start AS TIMESTAMPTZ)) AS DATE) END AS service_start_date,
       CASE WHEN regexp_matches(service_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(service_end AS DATE)
            WHEN regexp_matches(service_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(timezone('UTC', try_cast(service_end AS TIMESTAMPTZ)) AS DATE) END AS service_end_date,
       net_value, net_currency, dg.diagnosis AS diagnosis_code, dg.sequence AS diagnosis_sequence,
       encounter AS encounter_id, encounter_class AS encounter_type, total_value AS claim_total_value,
       1 AS item_count, ins.coverage AS coverage
FROM fanned
"""

# The fact without the insurance unnest.
CLAIM_ITEM_DETAIL = """
WITH diag AS (
  SELECT claim_id, patient_id, provider_reference_id, claim_type_info, total_value, all_insurances,
         unnest(CASE WHEN len(diagnoses) > 0 THEN diagnoses ELSE [NULL] END) AS dg
  FROM claims
), diag_cond AS (
  SELECT d.*, k.condition_id, k.code, k.code_system, k.codings, k.code_text,
         k.category, k.category_code, k.category_codings
  FROM diag d LEFT JOIN conditions k ON k.condition_id = d.dg.diagnosis
), diag_coding AS (
  SELECT *, unnest(CASE WHEN len(codings) > 0 THEN codings ELSE [NULL] END) AS cg FROM diag_cond
), lines AS (
  SELECT i.*, e.encounter_class
  FROM claim_items i LEFT JOIN encounters e ON e.encounter_id = i.encounter
), joined AS (
  SELECT c.*, o.organization_id, o.organization_name, o.organization_type,
         l.item_sequence, l.item_type, l.item_code, l.item_display, l.service_start, l.service_end,
         l.net_value, l.net_currency, l.encounter, l.encounter_class
  FROM diag_coding c
  LEFT JOIN organizations o ON o.organization_id = c.provider_reference_id
  LEFT JOIN lines l ON l.claim_id = c.claim_id
)
SELECT claim_id, patient_id, provider_reference_id AS provider_id, organization_id, organization_name,
       organization_type, item_sequence, item_type, item_code, item_display AS item_description,
       claim_type_info, condition_id, code, code_system, codings, code_text, category, category_code,
       category_codings, cg.display AS diagnosis_text,
       CASE WHEN regexp_matches(service_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(service_start AS DATE)
            WHEN regexp_matches(service_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(timezone('UTC', try_cast(service_start AS TIMESTAMPTZ)) AS DATE) END AS service_start_date,
       CASE WHEN regexp_matches(service_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(service_end AS DATE)
            WHEN regexp_matches(service_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(timezone('UTC', try_cast(service_end AS TIMESTAMPTZ)) AS DATE) END AS service_end_date,
       net_value, net_currency, dg.diagnosis AS diagnosis_code, dg.sequence AS diagnosis_sequence,
       encounter AS encounter_id, encounter_class AS encounter_type, total_value AS claim_total_value,
       1 AS item_count
FROM joined
"""

CLAIM_ITEM_LOOKUP = """
SELECT c.claim_id, c.patient_id, c.provider_reference_id AS provider_id, o.organization_id,
       o.organization_name, o.organization_type, i.item_sequence, i.item_code,
       i.item_display AS item_description, i.net_value, i.encounter AS encounter_id,
       e.encounter_class AS encounter_type, c.total_value AS claim_total_value
FROM claims c
LEFT JOIN organizations o ON o.organization_id = c.provider_reference_id
LEFT JOIN claim_items i ON i.claim_id = c.claim_id
LEFT JOIN encounters e ON e.encounter_id = i.encounter
"""

CLAIM_DIAGNOSES = """
SELECT claim_id, d.diagnosis AS diagnosis_code, d.sequence AS diagnosis_sequence
FROM (SELECT claim_id, unnest(diagnoses) AS d FROM claims)
"""

CLAIM_INSURANCES = """
SELECT claim_id, i.coverage AS coverage
FROM (SELECT claim_id, unnest(CASE WHEN len(all_insurances) > 0 THEN all_insurances ELSE [NULL] END) AS i
      FROM claims)
"""

CLAIM_CONDITIONS = """
WITH d AS (
  SELECT claim_id, unnest(CASE WHEN len(diagnoses) > 0 THEN diagnoses ELSE [NULL] END) AS dg FROM claims
)
SELECT d.claim_id, d.dg.diagnosis AS diagnosis_code, d.dg.sequence AS diagnosis_sequence,
       k.condition_id, k.code, k.code_system, k.codings, k.code_text, k.category, k.category_code,
       k.category_codings
FROM d LEFT JOIN conditions k ON k.condition_id = d.dg.diagnosis
"""

CLAIM_CONDITION_CODINGS = """
WITH cc AS ({claim_conditions}),
x AS (SELECT *, unnest(CASE WHEN len(codings) > 0 THEN codings ELSE [NULL] END) AS cg FROM cc)
SELECT claim_id, diagnosis_code, diagnosis_sequence, condition_id, code, code_system, codings,
       code_text, category, category_code, category_codings, cg.display AS diagnosis_text
FROM x
""".replace("{claim_conditions}", CLAIM_CONDITIONS)

_LISTING = (
    "claim_id, item_sequence, item_code, item_description, diagnosis_code, diagnosis_sequence, "
    "condition_id, diagnosis_text, net_value, claim_total_value"
)

CLAIMS_WITH_DIAGNOSIS = f"SELECT {_LISTING} FROM ({CLAIM_ITEM_DETAIL}) WHERE diagnosis_code IS NOT NULL"

CLAIMS_WITHOUT_DIAGNOSIS = (
    f"SELECT {_LISTING} FROM ({CLAIM_ITEM_DETAIL}) "
    "WHERE diagnosis_code IS NULL AND item_description IS NULL"
)

DIM_ORGANIZATIONS = """
SELECT DISTINCT organization_id, organization_name, organization_type, active FROM organizations
"""

DIM_DIAGNOSIS = """
SELECT DISTINCT d.diagnosis AS diagnosis_code FROM (SELECT unnest(diagnoses) AS d FROM claims)
"""

DIM_ITEM_CODE = """
SELECT DISTINCT item_code, item_display AS item_description, item_system AS item_code_system
FROM claim_items
"""

DIM_ENCOUNTER = """
SELECT DISTINCT encounter_id, encounter_class, start_datetime, end_datetime, patient_id FROM encounters
"""

FACT_RECONCILIATION = f"""
WITH f AS ({FACT_CLAIM_ITEM})
SELECT (SELECT count(*) FROM f) AS fact_rows,
       (SELECT count(*) FROM f LEFT JOIN ({DIM_ORGANIZATIONS}) o
          ON o.organization_id = f.organization_id) AS with_organizations,
       (SELECT count(*) FROM f LEFT JOIN ({DIM_ITEM_CODE}) i
          ON i.item_code = f.item_code AND i.item_description = f.item_description) AS with_item_codes,
       (SELECT count(*) FROM f LEFT JOIN ({DIM_ENCOUNTER}) e
          ON e.encounter_id = f.encounter_id) AS with_encounters
"""

# Exact money: each value at 2 decimals, summed exactly, rounded half up.
_TOTAL = "CAST(round(sum(CAST(claim_total_value AS DECIMAL(18,2))), 2) AS DOUBLE)"


def _top(name: str, k: int = 5) -> str:
    return f"""
WITH f AS ({FACT_CLAIM_ITEM}),
g AS (SELECT {name}, {_TOTAL} AS total_claims FROM f GROUP BY {name}),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_claims DESC NULLS LAST, {name} ASC NULLS LAST) AS INTEGER)
             AS rank, {name}, total_claims FROM g)
SELECT rank, {name}, total_claims FROM r WHERE rank <= {k}
"""


TOP_ORGANIZATIONS = _top("organization_name")
TOP_ITEMS = _top("item_description")

TOP_ORGANIZATIONS_PER_CLAIM = f"""
WITH f AS ({FACT_CLAIM_ITEM}),
c AS (SELECT organization_name, claim_id, max(CAST(claim_total_value AS DECIMAL(18,2))) AS v
      FROM f GROUP BY organization_name, claim_id),
g AS (SELECT organization_name, CAST(round(sum(v), 2) AS DOUBLE) AS total_claims
      FROM c GROUP BY organization_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_claims DESC NULLS LAST,
                                      organization_name ASC NULLS LAST) AS INTEGER) AS rank,
             organization_name, total_claims FROM g)
SELECT rank, organization_name, total_claims FROM r WHERE rank <= 5
"""

TOTALS_BY_ITEM = f"""
WITH f AS ({FACT_CLAIM_ITEM})
SELECT item_description, {_TOTAL} AS total_claims FROM f GROUP BY item_description
"""

TOTALS_BY_ITEM_ORGANIZATION = f"""
WITH f AS ({FACT_CLAIM_ITEM})
SELECT item_description, organization_name, {_TOTAL} AS total_claims
FROM f GROUP BY item_description, organization_name
"""

TOTALS_BY_COVERAGE = f"""
WITH f AS ({FACT_CLAIM_ITEM})
SELECT coverage, {_TOTAL} AS total_claims FROM f GROUP BY coverage
"""

ENCOUNTERS_BY_ORGANIZATION = f"""
WITH f AS ({FACT_CLAIM_ITEM})
SELECT organization_name, count(encounter_id) AS encounter_count FROM f GROUP BY organization_name
"""

CLAIMS_BY_FACILITY_TYPE = f"""
WITH f AS ({FACT_CLAIM_ITEM}),
c AS (SELECT organization_name, encounter_type, claim_id,
             max(CAST(claim_total_value AS DECIMAL(18,2))) AS v
      FROM f GROUP BY organization_name, encounter_type, claim_id)
SELECT organization_name, encounter_type, count(*) AS claim_count,
       CAST(round(sum(v), 2) AS DOUBLE) AS total_value
FROM c GROUP BY organization_name, encounter_type
"""

BROKEN_REFERENCES = """
WITH refs AS (
  SELECT 'claim_provider' AS link, provider_reference_id AS id FROM claims
  UNION ALL SELECT 'claim_diagnosis', unnest(diagnoses).diagnosis FROM claims
  UNION ALL SELECT 'item_claim', claim_id FROM claim_items
  UNION ALL SELECT 'item_encounter', encounter FROM claim_items
), targets AS (
  SELECT DISTINCT 'claim_provider' AS link, organization_id AS id FROM organizations
  UNION SELECT 'claim_diagnosis', condition_id FROM conditions
  UNION SELECT 'item_claim', claim_id FROM claims
  UNION SELECT 'item_encounter', encounter_id FROM encounters
)
SELECT link, id, count(*) FROM refs
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.link = refs.link AND t.id = refs.id)
GROUP BY link, id
"""

PROVIDER_COST_TRENDS = """
WITH once AS (
  SELECT DISTINCT claim_id, provider_reference_id AS provider_id,
         CAST(date_trunc('month', created) AS DATE) AS month, CAST(total_value AS DECIMAL(18, 2)) AS value
  FROM claims WHERE provider_reference_id IS NOT NULL AND created IS NOT NULL AND total_value IS NOT NULL
), means AS (
  SELECT provider_id, month, count(*) AS n, sum(value) AS total, CAST(sum(value) AS DOUBLE) / count(*) AS mean
  FROM once GROUP BY ALL
), months AS (
  SELECT month, CAST(sum(total) AS DOUBLE) / sum(n) AS mean, stddev_pop(mean) AS spread FROM means GROUP BY month
)
SELECT m.provider_id, m.month, m.n, CAST(m.total AS DOUBLE), m.mean, p.mean, months.mean, months.spread
FROM means m JOIN months USING (month)
LEFT JOIN means p ON p.provider_id = m.provider_id AND p.month = m.month - INTERVAL 1 MONTH
"""
