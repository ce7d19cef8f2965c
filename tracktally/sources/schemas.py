"""Schemas, primary keys and foreign keys of the store's tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
MONEY = DecimalType(12, 2)
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


STORE_TABLES = {
    "store_customer": _build_schema(
        customer_id=ID, first_name=TEXT, last_name=TEXT, country=TEXT
    ),
    "invoice": _build_schema(
        invoice_id=ID,
        customer_id=ID,
        invoice_date=TIME,
        billing_country=TEXT,
        billing_state=TEXT,
        billing_city=TEXT,
        total=MONEY,
    ),
    "invoice_line": _build_schema(
        invoice_line_id=ID,
        invoice_id=ID,
        track_id=ID,
        unit_price=MONEY,
        quantity=INTEGER,
    ),
    "track": _build_schema(
        track_id=ID, name=TEXT, album_id=ID, genre_id=ID, media_type_id=ID
    ),
    "album": _build_schema(album_id=ID, title=TEXT, artist_id=ID),
    "artist": _build_schema(artist_id=ID, name=TEXT),
    "genre": _build_schema(genre_id=ID, name=TEXT),
    "media_type": _build_schema(media_type_id=ID, name=TEXT),
    "playlist": _build_schema(playlist_id=ID, name=TEXT),
    "playlist_track": _build_schema(playlist_id=ID, track_id=ID),
}

FEEDS = {
    "invoice_change": _build_schema(
        change_id=ID,
        op=TEXT,
        changed_at=TIME,
        invoice_id=ID,
        customer_id=ID,
        invoice_date=TEXT,
        billing_country=TEXT,
        billing_state=TEXT,
        billing_city=TEXT,
        total=TEXT,
    ),
    "album_release": _build_schema(album_id=ID, release_year=INTEGER, reported_at=TIME),
}

SCHEMAS = {**STORE_TABLES, **FEEDS}

# (child table, column, parent table). The parent's primary key has the same column name.
FOREIGN_KEYS = [
    ("invoice", "customer_id", "store_customer"),
    ("invoice_line", "invoice_id", "invoice"),
    ("invoice_line", "track_id", "track"),
    ("track", "album_id", "album"),
    ("track", "genre_id", "genre"),
    ("track", "media_type_id", "media_type"),
    ("album", "artist_id", "artist"),
    ("playlist_track", "playlist_id", "playlist"),
    ("playlist_track", "track_id", "track"),
]


def key_columns(table: str) -> list[str]:
    """Return the primary key columns of a store table. The key is unique and never null."""
    columns = STORE_TABLES[table].fieldNames()
    return columns if table == "playlist_track" else columns[:1]
