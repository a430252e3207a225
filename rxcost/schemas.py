"""Declared schemas, silver column lists and the identifier-name denylist.

Two schema sets are declared for the twelve raw tables:

* ``DOCUMENTED_SCHEMAS`` is the documented exchange format: every column the
  producing systems promise, with the types the documentation gives. The
  request table is declared in its fourteen-column form. ``schema_conformance``
  compares delivered tables against it.
* ``LANDING_SCHEMAS`` is what the bronze copy binds by column name. It is the
  documented format, except that the two request/response times arrive as ISO
  text and are kept as delivered; silver parses them.

Columns that a table delivers beyond its declaration are carried through bronze
unchanged (typically identifying columns, which silver drops by name).
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "dim_member",
    "dim_plan",
    "dim_drug",
    "dim_pharmacy",
    "dim_prescriber",
    "fact_rtpb_request",
    "fact_price_quote",
    "fact_covered_alternative",
    "fact_claim",
    "formulary_rule",
    "pa_request",
    "audit_event",
)

_DOCUMENTED_DDL = {
    "dim_member": (
        "member_sk BIGINT, member_id STRING, gender STRING, age_band STRING, plan_id STRING, "
        "coverage_type STRING, segment STRING, enrollment_start_date DATE, enrollment_end_date DATE, "
        "is_active STRING, risk_score DOUBLE, region_code STRING"
    ),
    "dim_plan": (
        "plan_sk BIGINT, plan_id STRING, plan_name STRING, plan_type STRING, metal_tier STRING, "
        "network_type STRING, deductible_individual DECIMAL(12,2), deductible_family DECIMAL(12,2), "
        "oop_max_individual DECIMAL(12,2), oop_max_family DECIMAL(12,2), pbm_name STRING, is_dod STRING"
    ),
    "dim_drug": (
        "drug_sk BIGINT, ndc STRING, drug_name STRING, drug_class STRING, therapeutic_area STRING, "
        "is_generic STRING, tier INT, dosage_form STRING, strength STRING, route STRING, "
        "manufacturer STRING, is_specialty STRING"
    ),
    "dim_pharmacy": (
        "pharmacy_sk BIGINT, pharmacy_id STRING, pharmacy_name STRING, pharmacy_type STRING, "
        "chain_flag STRING, mail_order_flag STRING, latitude DOUBLE, longitude DOUBLE, "
        "region_code STRING, state_code STRING, opens_24hrs_flag STRING, preferred_network_flag STRING, "
        "contract_tier STRING"
    ),
    "dim_prescriber": (
        "prescriber_sk BIGINT, prescriber_id STRING, specialty STRING, organization_type STRING, "
        "practice_region STRING, is_high_volume STRING, network_status STRING, npi_bucket STRING, "
        "panel_flag STRING, telehealth_flag STRING, quality_score DOUBLE, "
        "prescribing_behavior_segment STRING"
    ),
    "fact_rtpb_request": (
        "transaction_id STRING, ts_request_utc TIMESTAMP, member_sk BIGINT, plan_sk BIGINT, "
        "prescriber_sk BIGINT, pharmacy_sk BIGINT, ndc STRING, days_supply INT, quantity INT, "
        "channel STRING, request_origin STRING, is_test STRING, correlation_id STRING, "
        "request_status STRING"
    ),
    "fact_price_quote": (
        "transaction_id STRING, patient_plan_type STRING, plan_id STRING, drug_ndc STRING, "
        "pharmacy_type STRING, requested_dosage STRING, requested_quantity INT, "
        "price_quote DECIMAL(12,2), prior_auth_required STRING, step_therapy_flag STRING, "
        "deductible_remaining DECIMAL(12,2), oop_remaining DECIMAL(12,2), "
        "response_timestamp_utc TIMESTAMP"
    ),
    "fact_covered_alternative": (
        "alt_row_id STRING, transaction_id STRING, alt_rank INT, alt_drug_ndc STRING, "
        "alt_drug_name STRING, alt_drug_type STRING, alt_dosage STRING, alt_quantity INT, "
        "alt_pharmacy_type STRING, alt_price_quote DECIMAL(12,2), alt_prior_auth_required STRING, "
        "formulary_tier INT, is_preferred STRING"
    ),
    "fact_claim": (
        "claim_id STRING, member_sk BIGINT, plan_sk BIGINT, pharmacy_sk BIGINT, ndc STRING, "
        "fill_date_utc TIMESTAMP, quantity INT, days_supply INT, paid_amount DECIMAL(12,2), "
        "member_oop_amount DECIMAL(12,2), claim_status STRING, reversal_flag STRING, "
        "is_mail_order STRING"
    ),
    "formulary_rule": (
        "rule_id STRING, plan_id STRING, ndc STRING, rule_type STRING, min_age INT, max_age INT, "
        "gender_restriction STRING, max_quantity INT, tier INT, preferred_flag STRING, "
        "effective_start_date DATE, effective_end_date DATE, is_active STRING"
    ),
    "pa_request": (
        "pa_request_id STRING, transaction_id STRING, member_sk BIGINT, plan_sk BIGINT, ndc STRING, "
        "request_channel STRING, request_timestamp_utc TIMESTAMP, decision_status STRING, "
        "decision_timestamp_utc TIMESTAMP, reason_code STRING, turnaround_hours INT, "
        "overridden_flag STRING, appeal_flag STRING"
    ),
    "audit_event": (
        "audit_event_id STRING, transaction_id STRING, event_timestamp_utc TIMESTAMP, "
        "event_type STRING, source_system STRING, user_role STRING, is_service_account STRING, "
        "request_ip_bucket STRING, success_flag STRING, latency_ms INT, retry_count INT, "
        "region_code STRING"
    ),
}

# Times that producing systems send as ISO-8601 text; bronze keeps the text.
_TEXT_TIMES = {
    "fact_rtpb_request": ("ts_request_utc",),
    "fact_price_quote": ("response_timestamp_utc",),
}


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(12,2)": T.DecimalType(12, 2),
}


def _parse(ddl: str) -> T.StructType:
    """Build a StructType from "name TYPE, ..." using the few types declared above."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DOCUMENTED_SCHEMAS: dict[str, T.StructType] = {t: _parse(ddl) for t, ddl in _DOCUMENTED_DDL.items()}


def _landing(table: str) -> T.StructType:
    text = set(_TEXT_TIMES.get(table, ()))
    return T.StructType(
        [
            T.StructField(f.name, T.StringType(), True) if f.name in text else f
            for f in DOCUMENTED_SCHEMAS[table].fields
        ]
    )


LANDING_SCHEMAS: dict[str, T.StructType] = {t: _landing(t) for t in RAW_TABLES}

# Identifier-like column names that never reach silver (compared lower-cased, whole name only).
PHI_COLUMN_NAMES = (
    "name", "first_name", "last_name", "full_name",
    "address", "street", "city", "county", "zip",
    "birth_date", "dob", "admission_date", "discharge_date", "death_date", "prescription_date",
    "phone", "phone_number", "fax", "email",
    "ssn", "social_security_number", "medical_record_number", "mrn", "patient_identifier",
    "health_plan_beneficiary_number", "subscriber_id", "account_number", "billing_account_number",
    "license_number", "certificate_number", "driver_license",
    "vehicle_identifier", "vin", "license_plate", "device_identifier", "device_serial",
    "url", "web_url", "portal_url", "ip_address",
    "biometric", "fingerprint", "voice_print", "retinal_scan", "photo", "full_face_photo",
)

# The prescriber identifier number is dropped from the silver dimensions as well.
PROVIDER_ID_COLUMN_NAMES = ("npi",)

# Silver quote columns, in order.
QUOTE_SILVER_COLUMNS = (
    "transaction_id", "patient_plan_type", "is_commercial", "is_dod", "plan_id", "metal_tier", "ndc",
    "drug_class", "therapeutic_area", "is_generic", "pharmacy_type", "requested_dosage",
    "requested_quantity", "price_quote", "prior_auth_required", "step_therapy_flag",
    "deductible_remaining", "oop_remaining", "high_cost_flag", "response_timestamp_utc",
)

# Silver alternative columns, in order (the raw order).
ALTERNATIVE_SILVER_COLUMNS = tuple(f.name for f in DOCUMENTED_SCHEMAS["fact_covered_alternative"].fields)

# Silver request columns, in order.
REQUEST_SILVER_COLUMNS = tuple(f.name for f in DOCUMENTED_SCHEMAS["fact_rtpb_request"].fields)

QUOTE_RAW_COLUMNS = tuple(f.name for f in LANDING_SCHEMAS["fact_price_quote"].fields)
AUDIT_RAW_COLUMNS = tuple(f.name for f in LANDING_SCHEMAS["audit_event"].fields)

# Join-key candidates for member enrichment, most specific first: member level, then plan level.
MEMBER_KEY_CANDIDATES = (
    ("member_id", "member"),
    ("member_sk", "member"),
    ("member_key", "member"),
    ("member_unique_id", "member"),
    ("member_unique_seq_nbr", "member"),
    ("plan_id", "plan"),
    ("plan_sk", "plan"),
    ("plan_key", "plan"),
)
