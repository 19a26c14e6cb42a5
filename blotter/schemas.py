"""Schema definitions for the source tables and the published victim table."""

POINT = "struct<x:double,y:double>"
LINE = f"array<{POINT}>"
# Nested as polygons, rings (exterior first, then holes) and vertices.
AREA = f"array<array<{LINE}>>"

SOURCE_SCHEMAS = {
    "raw_victims": (
        "cartodb_id bigint, objectid bigint, agency_id bigint, dc_key string, date_ string, "
        "time_ string, race string, latino int, sex string, age string, fatal int, "
        f"point_x double, point_y double, geom {POINT}, loaded_at timestamp_ntz"
    ),
    "prior_download": "page_id bigint, geojson string",
    "crime_incidents": f"objectid bigint, dc_key string, geom {POINT}",
    "city_limits": f"feature_id bigint, geom {AREA}",
    "boundaries": f"feature_id bigint, layer string, raw_label string, geom {AREA}",
    "street_network": (
        "objectid bigint, seg_id bigint, network string, responsibi string, length_ft double, "
        f"geom {LINE}"
    ),
    "street_centerlines": (
        f"objectid bigint, seg_id bigint, stname string, l_f_add bigint, geom {LINE}"
    ),
    "street_files": "file_name string, delivered_at timestamp_ntz, file_bytes binary",
    "court_records": (
        "dc_number string, docket_number string, case_status string, filing_date string, "
        "case_notes string, fetched_at timestamp_ntz"
    ),
    "stats_pages": (
        "snapshot_id bigint, agency_id bigint, fetched_at timestamp_ntz, html string, "
        "api_json string"
    ),
    "daily_totals": "line_no bigint, agency_id bigint, as_of timestamp_ntz, total bigint",
    "dataset_meta": "meta_key string, meta_value string",
}

# Optional `court_records` column holding the raw JSON record with all of its original fields.
RAW_JSON = "as_sent"

# The boundary layers, in the order in which their labels are published.
LAYERS = (
    "zip_code",
    "council_district",
    "police_district",
    "neighborhood",
    "school_name",
    "house_district",
    "senate_district",
)
# Layers labelled with a name; the others are labelled with a number.
NAMED_LAYERS = ("neighborhood", "school_name")

# The category labels that the dashboard filters on.
RACE_CODES = ("B", "H", "W", "A")
OTHER_RACE = "Other/Unknown"
SEXES = ("M", "F")
AGE_GROUPS = ("Younger than 18", "18 to 30", "31 to 45", "Older than 45", "Unknown")

# Properties of a published victim record, in file order. The point geometry is the 19th field.
PUBLISHED_PROPERTIES = {
    "dc_key": "string",
    "race": "string",
    "sex": "string",
    "fatal": "boolean",
    "date": "string",
    "age_group": "string",
    "has_court_case": "boolean",
    "age": "double",
    "street_name": "string",
    "block_number": "double",
    **dict.fromkeys(LAYERS, "string"),
    "segment_id": "string",
}

# Properties of a cleaned victim record, before enrichment with location and court case data.
CLEAN_PROPERTIES = {
    "cartodb_id": "bigint",
    "dc_key": "string",
    "date": "string",
    "race": "string",
    "sex": "string",
    "age": "double",
    "age_group": "string",
    "fatal": "boolean",
}

# Properties of a victim record in a GeoJSON download.
DOWNLOAD_PROPERTIES = {
    "cartodb_id": "bigint",
    "agency_id": "bigint",
    "dc_key": "string",
    "date_": "string",
    "time_": "string",
    "race": "string",
    "latino": "int",
    "sex": "string",
    "age": "string",
    "fatal": "int",
}
