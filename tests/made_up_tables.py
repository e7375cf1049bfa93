"""Small source tables full of traps. All of their content, the damaged lines included, is made up for the tests."""

import datetime
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siftframe.sources import schemas

N_PARCELS = 300
N_SALES = 900
N_SHOPPERS = 401
N_FLOWERS = 330
HOT_PARCEL_ID = 5_000_000_000

EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "NA",
    "null",
    "0650",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "é",
    "é",
    "🏠",
]


def make_extract_line(**fields: str) -> str:
    """Build a CSV line of the raw extract from the given field values, leaving all other fields empty."""
    return ",".join(
        ["7", *(fields.get(name, "") for name in schemas.WIDE_PROPERTIES.names)]
    )


EXTRACT_LINES = [
    ",".join(["", *schemas.WIDE_PROPERTIES.names]),
    make_extract_line(
        parcelid="1",
        fips="6037.0",
        logerror="-2.5e-05",
        transactiondate="2016-02-29",
        hashottuborspa="True",
    ),
    make_extract_line(
        parcelid="2",
        propertyzoningdesc='"a,""b"" "',
        propertycountylandusecode="0650",
        storydesc="None",
    ),
    make_extract_line(parcelid='"3"', latitude='""', taxamount="1.", roomcnt=".5"),
    make_extract_line(parcelid="9223372036854775807", id="-9223372036854775808"),
    "",
    make_extract_line(parcelid="9223372036854775808"),
    make_extract_line(fips="2147483648"),
    make_extract_line(fips="6037.5"),
    make_extract_line(latitude="1e999"),
    make_extract_line(latitude="NaN"),
    make_extract_line(longitude=" 1.0"),
    make_extract_line(bedroomcnt="1.0d"),
    make_extract_line(hashottuborspa="true"),
    make_extract_line(transactiondate="2017-02-30"),
    make_extract_line(transactiondate="2017-2-3"),
    make_extract_line(propertyzoningdesc='"cut short'),
    make_extract_line(propertyzoningdesc='"closed"early'),
    make_extract_line()[:-1],
    make_extract_line() + make_extract_line(),
    ",".join(["", *schemas.WIDE_PROPERTIES.names]),
]


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build skewed tables: one parcel, zip code, log error and duplicated row each make up about a third of their table."""
    rng = np.random.default_rng(7)

    def random_choices(options: list, n: int) -> list:
        return [options[i] for i in rng.integers(len(options), size=n)]

    def inject_values(values, **replacements: tuple[object, float]) -> list:
        values = list(values.tolist() if isinstance(values, np.ndarray) else values)
        for replacement, fraction in replacements.values():
            for i in np.flatnonzero(rng.random(len(values)) < fraction):
                values[i] = replacement
        return values

    def inject_missing(values, fraction: float = 0.01) -> list:
        return inject_values(values, null=(None, fraction), nan=(math.nan, fraction))

    n = N_PARCELS
    parcel_ids = [HOT_PARCEL_ID + 7 * i for i in range(n)]
    properties = {
        "parcelid": parcel_ids,
        "id": random_choices([1, 2, 3], n),
        "airconditioningtypeid": random_choices([None, None, None, 1, 99], n),
        "heatingorsystemtypeid": random_choices([None, 1, 1, 2, 3, 4, 5, 6, 7, 99], n),
        "propertylandusetypeid": random_choices(
            [261] * 8 + [262, 266, 279, 246, 31, None], n
        ),
        "latitude": inject_missing(
            34e6 + rng.normal(0, 3e3, n).round() + random_choices([0, 2e4], n)
        ),
        "longitude": inject_missing(-118e6 + rng.normal(0, 3e5, n).round()),
        "fips": inject_values(
            random_choices([6037, 6037, 6059, 6111], n),
            other=(6999, 0.02),
            null=(None, 0.02),
        ),
        "regionidzip": inject_values(
            rng.integers(1, 40, n), hot_key=(0, 0.33), null=(None, 0.02)
        ),
        "regionidcity": inject_values(rng.integers(1, 6, n), null=(None, 0.02)),
        "censustractandblock": (6 * 10**13 + 10**9 * rng.integers(0, 200, n)).tolist(),
        "bedroomcnt": inject_missing(
            random_choices([0.0, 1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 9.0], n)
        ),
        "bathroomcnt": inject_missing(
            random_choices([-0.0, 0.0, 1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 4.0, 4.5, 7.0], n)
        ),
        "calculatedbathnbr": [1.7] * n,
        "roomcnt": random_choices([0.0, 0.0, 6.0], n),
        "unitcnt": inject_missing(random_choices([1.0] * 12 + [2.0], n), 0.1),
        "calculatedfinishedsquarefeet": inject_missing(
            inject_values(rng.lognormal(7.3, 0.5, n).round(), boundary=(350.0, 0.02))
        ),
        "lotsizesquarefeet": inject_missing(rng.lognormal(9, 1, n).round(), 0.1),
        "basementsqft": [800.0] + [None] * (n - 1),
        "buildingqualitytypeid": inject_missing(random_choices([4.0, 7.0], n), 0.4),
        "yearbuilt": inject_missing(rng.integers(1900, 2016, n).astype(float)),
        "poolcnt": random_choices([1.0, None, None, math.nan], n),
        "fireplacecnt": random_choices(
            [1.0, 2.0, 0.0, None, None, None, None, math.nan], n
        ),
        "hashottuborspa": random_choices([True, False, None, None, None, None], n),
        "propertycountylandusecode": random_choices(
            ["0100", "100", "010c", "010C", " 010C"], n
        ),
        "propertyzoningdesc": random_choices([None, "x" * 9000, *EDGE_CASE_STRINGS], n),
        "taxvaluedollarcnt": inject_missing(
            inject_values(
                rng.lognormal(12.7, 1, n).round(), tie=(3e5, 0.33), boundary=(5e6, 0.02)
            )
        ),
        "taxamount": inject_missing(rng.lognormal(8, 1, n)),
        "assessmentyear": inject_missing([2016.0] * n),
        "taxdelinquencyflag": random_choices(["Y", "y", "", None, None, None, None], n),
    }
    hot_parcel_values = {
        "propertylandusetypeid": 261,
        "bedroomcnt": 3.0,
        "bathroomcnt": 2.0,
        "unitcnt": 1.0,
        "fips": 6037,
    }
    for column, value in hot_parcel_values.items():
        properties[column][0] = value

    start_date = datetime.date(2016, 12, 1)
    sale_dates = [
        start_date + datetime.timedelta(int(offset))
        for offset in rng.integers(0, 430, N_SALES)
    ]
    log_errors = inject_values(
        (0.03 * rng.standard_t(3, N_SALES)).round(3), tie=(0.03, 0.1), zero=(-0.0, 0.02)
    )
    sales = list(
        zip(
            inject_values(
                random_choices(parcel_ids[:-20], N_SALES),
                hot_key=(HOT_PARCEL_ID, 0.1),
                unknown=(1, 0.01),
            ),
            inject_missing(log_errors),
            inject_values(
                sale_dates,
                null=(None, 0.03),
                boundary=(datetime.date(2017, 7, 1), 0.02),
            ),
        )
    )
    sales = inject_values(
        sales, duplicate=((HOT_PARCEL_ID, 0.011, datetime.date(2017, 3, 3)), 0.3)
    )

    cluster_ids = rng.integers(3, size=N_SHOPPERS)
    shoppers = {
        "customer_id": [i if i % 5 else -(10**12) * i for i in range(N_SHOPPERS)],
        "gender": random_choices(
            ["Female"] * 6 + ["Male"] * 5 + ["male", "Male ", "", "it's", None],
            N_SHOPPERS,
        ),
        "age": inject_values(
            rng.integers(18, 35, N_SHOPPERS) + 18 * cluster_ids,
            null=(None, 0.02),
            outlier=(170, 0.01),
        ),
        "annual_income": inject_values(
            rng.integers(20, 60, N_SHOPPERS) + 35 * (cluster_ids == 1),
            tie=(50, 0.3),
            null=(None, 0.02),
            outlier=(300, 0.01),
        ),
        "spending_score": inject_values(
            rng.integers(1, 101, N_SHOPPERS), null=(None, 0.02), unknown=(-99, 0.02)
        ),
    }

    cluster_ids = rng.integers(3, size=N_FLOWERS)
    flowers = {
        "row_id": list(range(N_FLOWERS)),
        **{
            name: inject_missing(
                (start + step * cluster_ids + rng.normal(0, 0.35, N_FLOWERS)).round(2)
            )
            for name, start, step in zip(
                schemas.MEASUREMENTS.names[1:5], (5, 3.4, 1.5, 0.2), (0.8, -0.4, 2, 0.9)
            )
        },
        "species": inject_values(
            [("alba", "rubra", "Alba")[cluster_id] for cluster_id in cluster_ids],
            null=(None, 0.03),
            rare=("alba ", 0.005),
        ),
    }

    columns_by_table = {
        "properties_2017": properties,
        "predictions_2017": dict(zip(schemas.SALES.names, map(list, zip(*sales)))),
        "shoppers": shoppers,
        "measurements": flowers,
        "saved_copy_lines": {
            "line_id": list(range(len(EXTRACT_LINES))),
            "line": EXTRACT_LINES,
        },
    }
    for name, lookup_schema in schemas.LOOKUPS.items():
        ids = (
            [261, 262, 266, 246, 31, 290, 291]
            if name == "propertylandusetype"
            else list(range(1, 8))
        )
        columns_by_table[name] = dict(
            zip(
                lookup_schema.names,
                (ids, ["Wall", "None", "wall", "Poêle, à bois", "", None, "Wall"]),
            )
        )
    return {
        name: _to_arrow_table(name, columns)
        for name, columns in columns_by_table.items()
    }


def write_tables(
    tables: dict[str, pa.Table], output_dir: Path, n_files: int = 1
) -> Path:
    """Write each table as a single Parquet file, or as a directory of `n_files` part files."""
    for name, table in tables.items():
        path = output_dir / f"{name}.parquet"
        if n_files == 1:
            pq.write_table(table, path)
            continue
        path.mkdir()
        for i in range(n_files):
            pq.write_table(
                table.take(list(range(i, len(table), n_files))),
                path / f"part-{i}.parquet",
            )
    return output_dir


def _to_arrow_table(table_name: str, columns: dict[str, list]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLES[table_name])
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {column: columns.get(column, [None] * n_rows) for column in schema.names},
        schema,
    )
