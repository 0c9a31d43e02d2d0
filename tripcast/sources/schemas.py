"""Input schema definitions and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABELLED_USERS_SCHEMA = _build_schema(
    id=StringType(),
    date_account_created=DateType(),
    timestamp_first_active=LongType(),
    date_first_booking=DateType(),
    gender=StringType(),
    age=DoubleType(),
    signup_method=StringType(),
    signup_flow=IntegerType(),
    language=StringType(),
    affiliate_channel=StringType(),
    affiliate_provider=StringType(),
    first_affiliate_tracked=StringType(),
    signup_app=StringType(),
    first_device_type=StringType(),
    first_browser=StringType(),
    country_destination=StringType(),
)
NEW_USERS_SCHEMA = StructType(
    [field for field in LABELLED_USERS_SCHEMA if field.name != "country_destination"]
)
EVENTS_SCHEMA = _build_schema(
    user_id=StringType(),
    action=StringType(),
    action_type=StringType(),
    action_detail=StringType(),
    device_type=StringType(),
    secs_elapsed=DoubleType(),
)
POPULATION_SCHEMA = _build_schema(
    age_bucket=StringType(),
    country_destination=StringType(),
    gender=StringType(),
    population_in_thousands=DoubleType(),
)
CLASS_SCORES_SCHEMA = _build_schema(
    id=StringType(),
    model_name=StringType(),
    label=IntegerType(),
    scores=ArrayType(DoubleType()),
)
DELIVERIES_SCHEMA = _build_schema(
    file_name=StringType(),
    delivered_at=TimestampNTZType(),
    csv_text=StringType(),
)

TABLE_SCHEMAS = {
    "train_users": LABELLED_USERS_SCHEMA,
    "test_users": NEW_USERS_SCHEMA,
    "sessions": EVENTS_SCHEMA,
    "age_gender_bkts": POPULATION_SCHEMA,
    "class_scores": CLASS_SCORES_SCHEMA,
    "user_files": DELIVERIES_SCHEMA,
    "session_files": DELIVERIES_SCHEMA,
}

# Source types accepted for each declared type, since writers use different default types.
_COMPATIBLE_TYPES = {
    IntegerType: IntegralType,
    LongType: IntegralType,
    DoubleType: NumericType,
    TimestampNTZType: TimestampType,
}


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types and replace NaN with null.

    Raises ``SchemaError`` listing every missing or incompatible column in ``source``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"required column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual_type = actual_types[field.name].simpleString()
            errors.append(
                f"column {field.name} has type {actual_type}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.selectExpr(*map(_cast_to_declared_type, schema))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    is_same_type = actual.simpleString() == expected.simpleString()
    return is_same_type or isinstance(actual, _COMPATIBLE_TYPES.get(type(expected), ()))


def _cast_to_declared_type(field: StructField) -> str:
    expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, DoubleType):
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"
