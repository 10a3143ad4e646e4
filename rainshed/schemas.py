"""Explicit schemas for the input, Silver and Gold tables. No job uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The fields of a forecast document's location object.
PLACE_FIELDS = {
    "adm4": TEXT,
    "adm1": TEXT,
    "adm2": TEXT,
    "adm3": TEXT,
    "provinsi": TEXT,
    "kotkab": TEXT,
    "kecamatan": TEXT,
    "desa": TEXT,
    "lat": DOUBLE,
    "lon": DOUBLE,
}

# The fields of one three-hour slot of a forecast document.
SLOT_FIELDS = {
    "datetime": TIMESTAMP,
    "local_datetime": TIMESTAMP_NTZ,
    "t": DOUBLE,
    "tcc": LONG,
    "tp": DOUBLE,
    "weather": LONG,
    "weather_desc": TEXT,
    "weather_desc_en": TEXT,
    "wd_deg": LONG,
    "wd": TEXT,
    "wd_to": TEXT,
    "ws": DOUBLE,
    "hu": LONG,
    "vs": LONG,
    "vs_text": TEXT,
    "analysis_date": TIMESTAMP_NTZ,
}

SLOT_KEY = ["adm4", "datetime"]
FORECAST_COLUMNS = [*PLACE_FIELDS, *SLOT_FIELDS]

INPUT_TABLES = {
    "code_lines": make_schema(line_no=LONG, line=TEXT),
    "fetch_responses": make_schema(
        adm4=TEXT, attempt=INT, http_status=INT, failure=TEXT, body=TEXT
    ),
    "forecast_files": make_schema(file_name=TEXT, run_ts=TIMESTAMP, content=TEXT),
    "bronze_objects": make_schema(object_path=TEXT, modified_at=TIMESTAMP, body=TEXT),
    "checksum_registry": make_schema(source=TEXT, entry_key=TEXT, content_md5=TEXT),
    "forecast_slots": make_schema(
        slot_id=LONG,
        run_ts=TIMESTAMP,
        received_at=TIMESTAMP,
        **PLACE_FIELDS,
        **SLOT_FIELDS
    ),
    "profile_bindings": make_schema(binding_id=LONG, pulled_at=TIMESTAMP, binding=TEXT),
    "entity_statements": make_schema(
        entity_id=TEXT, property=TEXT, claim=TEXT, lat=DOUBLE, lon=DOUBLE
    ),
    "entity_labels": make_schema(entity_id=TEXT, lang=TEXT, label=TEXT),
    "match_reviews": make_schema(
        review_id=LONG, entity_id=TEXT, adm4=TEXT, same_place=BOOLEAN
    ),
    "table_versions": make_schema(
        table_name=TEXT,
        version=LONG,
        written_at=TIMESTAMP,
        committed=BOOLEAN,
        size_bytes=LONG,
    ),
}

# The star schema. Each table's first column is its primary key.
GOLD_TABLES = {
    "dim_location": make_schema(
        wilayah_id=INT,
        adm4=TEXT,
        adm3=TEXT,
        adm2=TEXT,
        adm1=TEXT,
        nama_desa=TEXT,
        kecamatan=TEXT,
        kabupaten=TEXT,
        provinsi=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        populasi=LONG,
        area_km2=DOUBLE,
    ),
    "dim_weather": make_schema(
        cuaca_id=INT, kode_cuaca=TEXT, deskripsi=TEXT, kategori_risiko=TEXT
    ),
    "dim_time": make_schema(
        waktu_id=INT,
        datetime=TIMESTAMP_NTZ,
        tanggal=TEXT,
        jam=INT,
        hari=TEXT,
        bulan=INT,
        tahun=INT,
    ),
    "fact_forecast": make_schema(
        fact_id=LONG,
        wilayah_id=INT,
        cuaca_id=INT,
        waktu_id=INT,
        suhu=DOUBLE,
        kelembaban=DOUBLE,
        kecepatan_angin=DOUBLE,
        arah_angin=TEXT,
    ),
}
