"""Table schemas for every layer. Readers use these explicit schemas and never rely on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BIT = BooleanType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend(schema: StructType, **column_types: DataType) -> StructType:
    """Return the schema with the given column types, keeping existing columns in position and appending new ones."""
    return columns(**{field.name: field.dataType for field in schema} | column_types)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def pick(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as a string."""
    return columns(**dict.fromkeys(schema.names, TEXT))


# Source systems

COVERAGE_SOURCE = columns(
    coverage_id=TEXT,
    coverage_name=TEXT,
    line_of_business=TEXT,
    coverage_type=TEXT,
    min_limit=MONEY,
    max_limit=MONEY,
    min_deductible=MONEY,
    max_deductible=MONEY,
    effective_date=DATE,
    is_active=BIT,
    source_coverage_code=TEXT,
    created_date=DATE,
    modified_date=DATE,
)

AGENT_SOURCE = columns(
    agent_id=TEXT,
    agent_first_name=TEXT,
    agent_last_name=TEXT,
    agent_email=TEXT,
    agent_phone=TEXT,
    agency_name=TEXT,
    agency_city=TEXT,
    agency_state=TEXT,
    agency_zip=TEXT,
    license_number=TEXT,
    licensed_states=TEXT,
    line_of_business=TEXT,
    hire_date=DATE,
    termination_date=DATE,
    is_active=BIT,
    ytd_policies_written=INT,
    ytd_premium_written=MONEY,
    created_date=DATE,
    modified_date=DATE,
)

POLICY_SOURCE = columns(
    policy_id=TEXT,
    policy_number=TEXT,
    customer_id=TEXT,
    agent_id=TEXT,
    coverage_id=TEXT,
    line_of_business=TEXT,
    policy_status=TEXT,
    effective_date=DATE,
    expiration_date=DATE,
    policy_term_months=INT,
    annual_premium=MONEY,
    monthly_premium=MONEY,
    deductible=MONEY,
    coverage_limit=MONEY,
    payment_plan=TEXT,
    cancellation_date=DATE,
    cancellation_reason=TEXT,
    underwriting_score=TEXT,
    risk_state=TEXT,
    created_date=DATE,
    modified_date=DATE,
)

CLAIMS_SOURCE = columns(
    claim_id=TEXT,
    claim_number=TEXT,
    policy_id=TEXT,
    loss_date=DATE,
    fnol_date=DATE,
    reported_date=DATE,
    peril_type=TEXT,
    loss_description=TEXT,
    claim_status=TEXT,
    reserve_amount=TEXT,
    settlement_amount=TEXT,
    close_date=DATE,
    adjuster_id=TEXT,
    adjuster_notes=TEXT,
    subrogation_flag=TEXT,
    fraud_flag=TEXT,
    cat_event_name=TEXT,
    litigation_flag=TEXT,
    created_date=DATE,
    modified_date=DATE,
)

# Maps each flattened customer column to its path in a source JSON record.
CUSTOMER_JSON_PATHS = {
    "customer_id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "email": "email",
    "phone": "phone",
    "date_of_birth": "dateOfBirth",
    "gender": "gender",
    "address_street": "address.street",
    "address_suite": "address.suite",
    "address_city": "address.city",
    "address_state": "address.state",
    "zip_code": "address.zipcode",
    "marital_status": "profile.maritalStatus",
    "occupation": "profile.occupation",
    "credit_score": "profile.creditScore",
    "risk_tier": "profile.riskTier",
    "preferred_contact": "profile.preferredContact",
    "customer_since": "profile.customerSince",
    "source_system": "meta.sourceSystem",
    "created_date": "meta.createdDate",
    "modified_date": "meta.modifiedDate",
}

# The customer Parquet archive has the same nesting, but leaf fields outside `address` use the flattened column names.
CUSTOMER_ARCHIVE_PATHS = {
    column: (
        path
        if path.startswith("address.")
        else ".".join([*path.split(".")[:-1], column])
    )
    for column, path in CUSTOMER_JSON_PATHS.items()
}


def build_nested_string_schema(paths: dict[str, str]) -> StructType:
    """Build a nested schema with a string field at each path. Paths may be at most two levels deep."""
    column_types: dict[str, DataType] = {}
    for path in paths.values():
        parent, _, leaf = path.partition(".")
        column_types[parent] = (
            extend(column_types.get(parent, columns()), **{leaf: TEXT})
            if leaf
            else TEXT
        )
    return columns(**column_types)


CUSTOMER_SOURCE = columns(**dict.fromkeys(CUSTOMER_JSON_PATHS, TEXT))
CUSTOMER_JSON = build_nested_string_schema(CUSTOMER_JSON_PATHS)
CUSTOMER_ARCHIVE = build_nested_string_schema(CUSTOMER_ARCHIVE_PATHS)

# Cleansed records. Each Silver table uses one of these schemas plus silver_load_date.

AUDIT_DATE_COLUMNS = ("created_date", "modified_date")

COVERAGE_CLEAN = COVERAGE_SOURCE
AGENT_CLEAN = extend(AGENT_SOURCE, is_active=INT)
CUSTOMER_CLEAN = extend(
    CUSTOMER_SOURCE,
    date_of_birth=DATE,
    credit_score=INT,
    customer_since=DATE,
    created_date=DATE,
    modified_date=DATE,
)
POLICY_CLEAN = extend(POLICY_SOURCE, underwriting_score=INT)
CLAIMS_CLEAN = extend(
    drop_fields(CLAIMS_SOURCE, *AUDIT_DATE_COLUMNS),
    reserve_amount=MONEY,
    settlement_amount=MONEY,
    fnol_lag_days=INT,
    is_orphaned_claim=TEXT,
    created_date=DATE,
    modified_date=DATE,
)

# Star schema. Each Gold table uses one of these, then the SCD2 columns if it tracks history, then gold_load_date.

DIMENSION_KEYS = ("customer_id", "agent_id", "coverage_id")
SCD2_COLUMN_TYPES = {"scd_start_date": DATE, "scd_end_date": DATE, "is_current": INT}

COVERAGE_STAR = extend(
    drop_fields(COVERAGE_CLEAN, "source_coverage_code", *AUDIT_DATE_COLUMNS),
    is_active=INT,
)
AGENT_STAR = pick(
    AGENT_CLEAN,
    "agent_id",
    "agent_first_name",
    "agent_last_name",
    "agent_email",
    "agent_phone",
    "agency_name",
    "agency_city",
    "agency_state",
    "agency_zip",
    "license_number",
    "line_of_business",
    "is_active",
    "hire_date",
    "termination_date",
)
CUSTOMER_STAR = drop_fields(CUSTOMER_CLEAN, "source_system")
POLICY_STAR = drop_fields(POLICY_CLEAN, *AUDIT_DATE_COLUMNS)
CLAIMS_STAR = pick(
    extend(CLAIMS_CLEAN, **dict.fromkeys(DIMENSION_KEYS, TEXT)),
    "claim_id",
    "claim_number",
    "policy_id",
    *DIMENSION_KEYS,
    "peril_type",
    "claim_status",
    "reserve_amount",
    "settlement_amount",
    "loss_date",
    "fnol_date",
    "reported_date",
    "close_date",
    "adjuster_id",
    "subrogation_flag",
    "fraud_flag",
    "cat_event_name",
    "litigation_flag",
    "fnol_lag_days",
    "is_orphaned_claim",
)

# Control tables and raw input files

WATERMARK_SCHEMA = columns(table_name=TEXT, last_load_date=TIMESTAMP)
VALIDATION_LOG_SCHEMA = columns(
    run_date=DATE,
    layer=TEXT,
    table_name=TEXT,
    run_id=TEXT,
    check_name=TEXT,
    check_status=TEXT,
    expected_value=TEXT,
    actual_value=TEXT,
    error_message=TEXT,
    logged_at=TIMESTAMP,
)
SOURCE_LINES_SCHEMA = columns(file_name=TEXT, line_no=BIGINT, entity=TEXT, line=TEXT)
CUSTOMER_FILES_SCHEMA = columns(file_name=TEXT, body=TEXT)
