"""Schema definitions for the input tables and the cleaned policies."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


RAW_POLICIES = StructType(
    _fields(
        idpol=LongType(),
        claimnb=LongType(),
        exposure=DoubleType(),
        vehpower=IntegerType(),
        vehage=IntegerType(),
        drivage=IntegerType(),
        bonusmalus=IntegerType(),
        vehbrand=StringType(),
        vehgas=StringType(),
        area=StringType(),
        density=IntegerType(),
        region=StringType(),
    )
)

RAW_CLAIMS = StructType(_fields(idpol=LongType(), claimamount=DoubleType()))

FILE_LINES = StructType(
    _fields(file_id=LongType(), line_no=LongType(), line_text=StringType())
)

POLICY_FEED = StructType(
    _fields(
        record_id=LongType(),
        delivered_on=DateType(),
        source_system=StringType(),
        changed_at=TimestampType(),
        change_type=StringType(),
    )
    + RAW_POLICIES.fields
)

CLAIM_FEED = StructType(
    _fields(
        record_id=LongType(),
        received_at=TimestampType(),
        claim_id=LongType(),
        valued_at=TimestampType(),
        idpol=LongType(),
        loss_date=DateType(),
        claimamount=DoubleType(),
        handler_note=StringType(),
    )
)

REGION_LOOKUP = StructType(
    _fields(region_key=StringType(), region_canonical=StringType())
)

TARIFF_FACTORS = StructType(
    _fields(
        factor_name=StringType(), factor_level=StringType(), multiplier=DoubleType()
    )
)

RATE_APPETITE = StructType(
    _fields(region=StringType(), age_band=StringType(), threshold=DoubleType())
)

STAGED_POLICIES = StructType(
    _fields(
        idpol=LongType(),
        claim_nb=LongType(),
        exposure=DoubleType(),
        veh_power=IntegerType(),
        veh_age=IntegerType(),
        driv_age=IntegerType(),
        bonus_malus=IntegerType(),
        veh_brand=StringType(),
        veh_gas=StringType(),
        area=StringType(),
        density=IntegerType(),
        region=StringType(),
        accident_year=IntegerType(),
    )
)

POLICY_BASE = StructType(
    STAGED_POLICIES.fields
    + _fields(
        claim_count=LongType(),
        policy_loss_raw=DoubleType(),
        policy_loss_capped=DoubleType(),
        has_claim=IntegerType(),
    )
)

# Reference tables, which do not grow with the book.
LOOKUPS = {
    "region_lookup": REGION_LOOKUP,
    "tariff_factors": TARIFF_FACTORS,
    "proposed_tariff": TARIFF_FACTORS,
    "rate_appetite": RATE_APPETITE,
}

SCHEMAS = {
    "raw_policies": RAW_POLICIES,
    "raw_claims": RAW_CLAIMS,
    "policy_file_lines": FILE_LINES,
    "claim_file_lines": FILE_LINES,
    "policy_feed": POLICY_FEED,
    "claim_feed": CLAIM_FEED,
    **LOOKUPS,
}
