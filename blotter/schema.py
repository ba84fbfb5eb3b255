"""Declared schemas of the feed and of the eight warehouse tables.

The incident schema is data: table columns, primary keys, references and the length
limits of the target column types. Operators take column names as parameters and the
load jobs pass these declarations to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Feed columns in the order of the delivered CSV header: (column, header text, type).
FEED_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("dr_no", "DR_NO", T.LongType()),
    ("date_rptd", "Date Rptd", T.StringType()),
    ("date_occ", "DATE OCC", T.StringType()),
    ("time_occ", "TIME OCC", T.IntegerType()),
    ("area", "AREA", T.IntegerType()),
    ("area_name", "AREA NAME", T.StringType()),
    ("rpt_dist_no", "Rpt Dist No", T.IntegerType()),
    ("part_1_2", "Part 1-2", T.IntegerType()),
    ("crm_cd", "Crm Cd", T.IntegerType()),
    ("crm_cd_desc", "Crm Cd Desc", T.StringType()),
    ("mocodes", "Mocodes", T.StringType()),
    ("vict_age", "Vict Age", T.IntegerType()),
    ("vict_sex", "Vict Sex", T.StringType()),
    ("vict_descent", "Vict Descent", T.StringType()),
    ("premis_cd", "Premis Cd", T.IntegerType()),
    ("premis_desc", "Premis Desc", T.StringType()),
    ("weapon_used_cd", "Weapon Used Cd", T.IntegerType()),
    ("weapon_desc", "Weapon Desc", T.StringType()),
    ("status", "Status", T.StringType()),
    ("status_desc", "Status Desc", T.StringType()),
    ("crm_cd_1", "Crm Cd 1", T.IntegerType()),
    ("crm_cd_2", "Crm Cd 2", T.IntegerType()),
    ("crm_cd_3", "Crm Cd 3", T.IntegerType()),
    ("crm_cd_4", "Crm Cd 4", T.IntegerType()),
    ("location", "LOCATION", T.StringType()),
    ("cross_street", "Cross Street", T.StringType()),
    ("lat", "LAT", T.DoubleType()),
    ("lon", "LON", T.DoubleType()),
]

# The extract a line was delivered in; a folder name in the CSV layout, not a CSV column.
EXTRACT_COLUMN = "extract_no"

FEED_NAMES: list[str] = [name for name, _, _ in FEED_COLUMNS] + [EXTRACT_COLUMN]
OFFENCE_SLOTS: list[str] = ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"]

FEED_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in FEED_COLUMNS]
    + [T.StructField(EXTRACT_COLUMN, T.IntegerType(), True)]
)

# The same columns under their CSV header names, for reading and writing CSV by position.
CSV_HEADER_SCHEMA = T.StructType([T.StructField(header, dtype, True) for _, header, dtype in FEED_COLUMNS])


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id_pk", T.LongType(), True),
        T.StructField("date_reported", T.DateType(), True),
        T.StructField("date_occured", T.TimestampNTZType(), True),
        T.StructField("victim_age", T.IntegerType(), True),
        T.StructField("victim_sex", T.StringType(), True),
        T.StructField("victim_decent", T.StringType(), True),
        T.StructField("area_id_fk", T.IntegerType(), True),
        T.StructField("premisis_id_fk", T.IntegerType(), True),
        T.StructField("weapon_id_fk", T.IntegerType(), True),
        T.StructField("location_id_fk", T.LongType(), True),
        T.StructField("status_code", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)
REPORT_COLUMNS: list[str] = REPORT_SCHEMA.fieldNames()


@dataclass(frozen=True)
class CodeTable:
    """A two-column code table fed from a (code, description) pair of feed columns."""

    name: str
    key: str
    value: str
    feed_code: str
    feed_value: str
    key_type: T.DataType

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, self.key_type, True), T.StructField(self.value, T.StringType(), True)]
        )


# The five code tables in the order the warehouse loads them.
CODE_TABLES: dict[str, CodeTable] = {
    t.name: t
    for t in [
        CodeTable("area", "area_id_pk", "area_name", "area", "area_name", T.IntegerType()),
        CodeTable("premisis", "premisis_id_pk", "premisis_desc", "premis_cd", "premis_desc", T.IntegerType()),
        CodeTable("weapon", "weapon_id_pk", "weapon", "weapon_used_cd", "weapon_desc", T.IntegerType()),
        CodeTable("status", "status_code", "status_desc", "status", "status_desc", T.StringType()),
        CodeTable("crime", "crime_id_pk", "crime_desc", "crm_cd", "crm_cd_desc", T.IntegerType()),
    ]
}

LOCATION_SCHEMA = T.StructType(
    [T.StructField("location_id_pk", T.LongType(), True), T.StructField("location_name", T.StringType(), True)]
)
BRIDGE_SCHEMA = T.StructType(
    [T.StructField("report_id_fk", T.LongType(), True), T.StructField("crime_id_fk", T.IntegerType(), True)]
)

# Warehouse tables, parents before children; this is also the merge order.
TABLE_ORDER: list[str] = ["area", "premisis", "weapon", "status", "crime", "location", "report", "crime_report"]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **{name: t.schema for name, t in CODE_TABLES.items()},
    "location": LOCATION_SCHEMA,
    "report": REPORT_SCHEMA,
    "crime_report": BRIDGE_SCHEMA,
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "area": ["area_id_pk"],
    "premisis": ["premisis_id_pk"],
    "weapon": ["weapon_id_pk"],
    "status": ["status_code"],
    "crime": ["crime_id_pk"],
    "location": ["location_id_pk"],
    "report": ["report_id_pk"],
    "crime_report": ["report_id_fk", "crime_id_fk"],
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column must be null or equal to some parent.key."""

    child: str
    column: str
    parent: str
    key: str


REFERENCES: list[Reference] = [
    Reference("report", "area_id_fk", "area", "area_id_pk"),
    Reference("report", "premisis_id_fk", "premisis", "premisis_id_pk"),
    Reference("report", "weapon_id_fk", "weapon", "weapon_id_pk"),
    Reference("report", "location_id_fk", "location", "location_id_pk"),
    Reference("report", "status_code", "status", "status_code"),
    Reference("crime_report", "report_id_fk", "report", "report_id_pk"),
    Reference("crime_report", "crime_id_fk", "crime", "crime_id_pk"),
]

# Limits of the target column types: INT columns that are stored as 64-bit here, CHAR(2)
# codes and VARCHAR(255) texts, as (table, column).
INT32_COLUMNS: list[tuple[str, str]] = [
    ("report", "report_id_pk"),
    ("crime_report", "report_id_fk"),
    ("location", "location_id_pk"),
    ("report", "location_id_fk"),
]
CODE_LENGTH = 2
CODE_COLUMNS: list[tuple[str, str]] = [
    ("status", "status_code"),
    ("report", "status_code"),
    ("report", "victim_sex"),
    ("report", "victim_decent"),
]
TEXT_LENGTH = 255
TEXT_COLUMNS: list[tuple[str, str]] = [
    ("area", "area_name"),
    ("premisis", "premisis_desc"),
    ("weapon", "weapon"),
    ("status", "status_desc"),
    ("crime", "crime_desc"),
    ("location", "location_name"),
]

# Feed columns bound by the same limits once loaded: two-character codes and long texts.
FEED_CODE_COLUMNS: list[str] = ["status", "vict_sex", "vict_descent"]
FEED_TEXT_COLUMNS: list[str] = ["area_name", "crm_cd_desc", "premis_desc", "weapon_desc", "status_desc"]
