"""Input schemas and the storage layout of each star schema table."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc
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
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


CATALOG_SCHEMA = schema_of(
    song_id=STRING,
    title=STRING,
    duration=DOUBLE,
    year=BIGINT,
    num_songs=BIGINT,
    artist_id=STRING,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)
DELIVERY_SCHEMA = schema_of(CATALOG_SCHEMA, delivered_at=TIMESTAMP)

# user_id and registration are strings because the apps send them both quoted and unquoted.
EVENT_SCHEMA = schema_of(
    user_id=STRING,
    session_id=BIGINT,
    item_in_session=BIGINT,
    ts=BIGINT,
    page=STRING,
    artist=STRING,
    song=STRING,
    length=DOUBLE,
    level=STRING,
    first_name=STRING,
    last_name=STRING,
    gender=STRING,
    registration=STRING,
    location=STRING,
    user_agent=STRING,
    auth=STRING,
    method=STRING,
    status=BIGINT,
)
LOG_SCHEMA = schema_of(EVENT_SCHEMA, file_date=DATE)

# Maps event column names to their JSON field names, where the two differ.
EVENT_JSON_NAMES = {
    "user_id": "userId",
    "session_id": "sessionId",
    "item_in_session": "itemInSession",
    "first_name": "firstName",
    "last_name": "lastName",
    "user_agent": "userAgent",
}

ERASURE_SCHEMA = schema_of(request_id=BIGINT, user_id=STRING, requested_at=TIMESTAMP)
FEED_SCHEMA = select_fields(
    LOG_SCHEMA, "user_id", "session_id", "item_in_session", "ts", "page", "file_date"
)

RAW_FILE_SCHEMA = schema_of(file_path=STRING, raw_json=STRING)
RAW_LINE_SCHEMA = schema_of(file_path=STRING, line_no=BIGINT, raw_json=STRING)


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table in Parquet files.

    ``order_by`` is the sort order within each file, and across files for unpartitioned tables.
    ``id_column`` names a surrogate key that is assigned at write time.
    ``pieces`` is the number of tasks that can write a partition that is too small for Spark to
    split automatically. ``many_folders`` flags high-cardinality partitioning, where write time is
    dominated by opening files rather than by data volume.
    """

    name: str
    schema: StructType
    order_by: tuple[str, ...] = ()
    descending: bool = False
    partition_by: tuple[str, ...] = ()
    id_column: str | None = None
    pieces: int = 1
    many_folders: bool = False

    def sort_key(self) -> list[Column]:
        direction = desc if self.descending else asc
        return [direction(name) for name in self.order_by]


SONGS = TableLayout(
    "songs",
    schema_of(
        song_id=STRING, title=STRING, artist_id=STRING, year=BIGINT, duration=DOUBLE
    ),
    order_by=("song_id",),
    partition_by=("year", "artist_id"),
    many_folders=True,
)
# The songs table partitioned by year only, which produces far fewer files.
COMPACT_SONGS = TableLayout(
    "songs", SONGS.schema, order_by=("artist_id", "song_id"), partition_by=("year",)
)
ARTISTS = TableLayout(
    "artists",
    schema_of(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    order_by=("artist_id",),
    descending=True,
)
USERS = TableLayout(
    "users",
    schema_of(
        user_id=STRING, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
    order_by=("last_name", "user_id"),
)
TIME = TableLayout(
    "time",
    schema_of(
        start_time=STRING, hour=INT, day=INT, week=INT, month=INT, year=INT, weekday=INT
    ),
    order_by=("start_time",),
    partition_by=("year", "month"),
    pieces=16,
)
SONGPLAYS = TableLayout(
    "songplays",
    schema_of(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=STRING,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        session_id=BIGINT,
        location=STRING,
        user_agent=STRING,
        year=INT,
        month=INT,
    ),
    order_by=("user_id", "session_id"),
    partition_by=("year", "month"),
    id_column="songplay_id",
    pieces=16,
)

STAR_LAYOUTS = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)
