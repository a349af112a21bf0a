"""The aviation incident data model: raw columns, cleaning rules, the star.

The rules are declared as data here; the jobs in ``cleaning`` and ``star``
apply them. Column names are the source headers lower-cased with ``_`` for
``.`` (``Event.Id`` becomes ``event_id``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

# The 31 source columns, in file order.
SOURCE_COLUMNS = (
    "event_id", "investigation_type", "accident_number", "event_date", "location", "country",
    "latitude", "longitude", "airport_code", "airport_name", "injury_severity", "aircraft_damage",
    "aircraft_category", "registration_number", "make", "model", "amateur_built",
    "number_of_engines", "engine_type", "far_description", "schedule", "purpose_of_flight",
    "air_carrier", "total_fatal_injuries", "total_serious_injuries", "total_minor_injuries",
    "total_uninjured", "weather_condition", "broad_phase_of_flight", "report_status",
    "publication_date",
)

# Source file headers for each column, for reading an original CSV delivery.
SOURCE_HEADERS = {
    "Event.Id": "event_id", "Investigation.Type": "investigation_type",
    "Accident.Number": "accident_number", "Event.Date": "event_date", "Location": "location",
    "Country": "country", "Latitude": "latitude", "Longitude": "longitude",
    "Airport.Code": "airport_code", "Airport.Name": "airport_name",
    "Injury.Severity": "injury_severity", "Aircraft.damage": "aircraft_damage",
    "Aircraft.Category": "aircraft_category", "Registration.Number": "registration_number",
    "Make": "make", "Model": "model", "Amateur.Built": "amateur_built",
    "Number.of.Engines": "number_of_engines", "Engine.Type": "engine_type",
    "FAR.Description": "far_description", "Schedule": "schedule",
    "Purpose.of.flight": "purpose_of_flight", "Air.carrier": "air_carrier",
    "Total.Fatal.Injuries": "total_fatal_injuries",
    "Total.Serious.Injuries": "total_serious_injuries",
    "Total.Minor.Injuries": "total_minor_injuries", "Total.Uninjured": "total_uninjured",
    "Weather.Condition": "weather_condition", "Broad.phase.of.flight": "broad_phase_of_flight",
    "Report.Status": "report_status", "Publication.Date": "publication_date",
}

# Position of a record in the delivery stream, and the delivered file name.
ORDER_COLUMN = "record_no"
FILE_COLUMN = "extract_name"

# Text columns and the width each is cut to after normalisation.
TEXT_WIDTHS = {
    "event_id": 50, "investigation_type": 50, "accident_number": 50, "location": 200,
    "country": 100, "airport_name": 200, "injury_severity": 50, "aircraft_damage": 50,
    "aircraft_category": 50, "registration_number": 50, "make": 100, "model": 100,
    "engine_type": 50, "far_description": 200, "schedule": 50, "purpose_of_flight": 100,
    "air_carrier": 200, "weather_condition": 50, "broad_phase_of_flight": 100,
    "report_status": 50,
}
DATE_COLUMNS = ("event_date", "publication_date")
COUNT_COLUMNS = ("number_of_engines", "total_fatal_injuries", "total_serious_injuries",
                 "total_minor_injuries", "total_uninjured")
INJURY_COLUMNS = COUNT_COLUMNS[1:]
COORDINATE_BOUNDS = {"latitude": 90.0, "longitude": 180.0}
# Kept exactly as delivered (missing values become null): never trimmed or cut.
RAW_TEXT_COLUMNS = ("airport_code",)
AIRPORT_CODE_WIDTH = 20

_TYPES = {
    "event_date": DateType(), "publication_date": DateType(),
    "latitude": DecimalType(10, 6), "longitude": DecimalType(10, 6),
    "amateur_built": BooleanType(),
    **{c: IntegerType() for c in COUNT_COLUMNS},
}

CLEAN_SCHEMA = StructType(
    [StructField(ORDER_COLUMN, LongType(), False)]
    + [StructField(c, _TYPES.get(c, StringType()), True) for c in SOURCE_COLUMNS])

SILVER_SCHEMA = StructType(
    [StructField(c, _TYPES.get(c, StringType()), True) for c in SOURCE_COLUMNS]
    + [StructField("created_at", TimestampNTZType(), True),
       StructField("source_row", LongType(), True)])

# Star dimensions: table name, surrogate key, natural-key attributes (silver names).
DIMENSIONS = {
    "dim_time": ("time_key", ("event_date", "publication_date")),
    "dim_severity": ("severity_key", ("injury_severity", "investigation_type", "report_status")),
    "dim_aircraft": ("aircraft_key", ("aircraft_category", "make", "model", "registration_number",
                                      "engine_type", "number_of_engines", "amateur_built",
                                      "aircraft_damage")),
    "dim_geography": ("geography_key", ("country", "latitude", "longitude", "airport_code",
                                        "airport_name", "location")),
    "dim_phase": ("phase_key", ("broad_phase_of_flight",)),
    "dim_operation": ("operation_key", ("purpose_of_flight", "schedule", "air_carrier",
                                        "far_description")),
    "dim_weather": ("weather_key", ("weather_condition",)),
}
# Dimensions that grow with the events (one tuple per date pair, aircraft or
# place); the others hold a bounded set of codes.
GROWING_DIMENSIONS = ("dim_time", "dim_aircraft", "dim_geography")
# Fact measures: silver name -> fact name.
FACT_MEASURES = {
    "total_fatal_injuries": "fatal_injuries", "total_serious_injuries": "serious_injuries",
    "total_minor_injuries": "minor_injuries", "total_uninjured": "uninjured",
}
FACT_COLUMNS = ("accident_key", *[k for k, _ in DIMENSIONS.values()], "event_id",
                "accident_number", *FACT_MEASURES.values())
STAR_TABLES = ("fact_accident", *DIMENSIONS)
SILVER_TABLE = "accident_events"
RAW_TABLE = "accident_extract"
FACT_TABLE = "fact_accident"
