"""Schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per parcel.
PROPERTIES = _build_schema(
    parcelid=BIGINT,
    id=BIGINT,
    airconditioningtypeid=BIGINT,
    architecturalstyletypeid=BIGINT,
    buildingclasstypeid=BIGINT,
    heatingorsystemtypeid=BIGINT,
    propertylandusetypeid=BIGINT,
    storytypeid=BIGINT,
    typeconstructiontypeid=BIGINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    fips=INT,
    regionidzip=BIGINT,
    regionidcity=BIGINT,
    regionidneighborhood=BIGINT,
    censustractandblock=BIGINT,
    bedroomcnt=DOUBLE,
    bathroomcnt=DOUBLE,
    calculatedbathnbr=DOUBLE,
    fullbathcnt=DOUBLE,
    roomcnt=DOUBLE,
    unitcnt=DOUBLE,
    calculatedfinishedsquarefeet=DOUBLE,
    finishedsquarefeet12=DOUBLE,
    lotsizesquarefeet=DOUBLE,
    basementsqft=DOUBLE,
    buildingqualitytypeid=DOUBLE,
    yearbuilt=DOUBLE,
    numberofstories=DOUBLE,
    garagecarcnt=DOUBLE,
    garagetotalsqft=DOUBLE,
    poolcnt=DOUBLE,
    poolsizesum=DOUBLE,
    fireplacecnt=DOUBLE,
    hashottuborspa=BOOLEAN,
    propertycountylandusecode=STRING,
    propertyzoningdesc=STRING,
    taxvaluedollarcnt=DOUBLE,
    structuretaxvaluedollarcnt=DOUBLE,
    landtaxvaluedollarcnt=DOUBLE,
    taxamount=DOUBLE,
    assessmentyear=DOUBLE,
    taxdelinquencyflag=STRING,
    taxdelinquencyyear=DOUBLE,
)

# One row per recorded sale. logerror is the log of the estimated price minus the log of the sale price.
SALES = _build_schema(parcelid=BIGINT, logerror=DOUBLE, transactiondate=DATE)

# Each lookup table "<subject>type" maps the property column "<subject>typeid" to a description, "<subject>desc".
LOOKUP_SUBJECTS = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)
LOOKUPS = {
    f"{subject}type": _build_schema(
        **{f"{subject}typeid": BIGINT, f"{subject}desc": STRING}
    )
    for subject in LOOKUP_SUBJECTS
}

# The denormalized table: a property joined with one of its sales and the descriptions from all lookup tables.
WIDE_PROPERTIES = StructType(
    [*PROPERTIES, *SALES[1:], *(lookup[1] for lookup in LOOKUPS.values())]
)

SAVED_COPY_LINES = _build_schema(line_id=BIGINT, line=STRING)

SHOPPERS = _build_schema(
    customer_id=BIGINT,
    gender=STRING,
    age=BIGINT,
    annual_income=BIGINT,
    spending_score=BIGINT,
)

MEASUREMENTS = _build_schema(
    row_id=BIGINT,
    sepal_length=DOUBLE,
    sepal_width=DOUBLE,
    petal_length=DOUBLE,
    petal_width=DOUBLE,
    species=STRING,
)

TABLES = {
    "properties_2017": PROPERTIES,
    "predictions_2017": SALES,
    **LOOKUPS,
    "saved_copy_lines": SAVED_COPY_LINES,
    "shoppers": SHOPPERS,
    "measurements": MEASUREMENTS,
}
