"""Maintain the latest record for each user, handling late and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playmart.functions.ordering import unpack_struct
from playmart.functions.predicates import all_not_null
from playmart.functions.timeparts import epoch_ms_to_timestamp
from playmart.operators import facts
from playmart.operators.dimensions import USER_ATTRIBUTES, latest_play
from playmart.schemas import BIGINT, TIMESTAMP, USERS, schema_of
from playmart.store.distinct import DEFAULT_NUM_BUCKETS
from playmart.store.keyed import KeyedTable
from playmart.streaming.job import StreamJob

_USERS_SCHEMA = schema_of(USERS.schema, last_play=TIMESTAMP, plays=BIGINT)


class LatestUsersJob(StreamJob):
    """Upsert each user's play count and the attributes from their latest play.

    The state store keeps each user's latest play and emits only the users that changed. A batch
    writes just those rows, and reads the table only when compacting a bucket.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        super().__init__(spark, output_dir)
        self.users = KeyedTable(
            spark, self.path("users"), _USERS_SCHEMA, "user_id", buckets
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        last_play = epoch_ms_to_timestamp("play.ts").alias("last_play")
        return (
            facts.plays(events)
            .filter(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(latest_play().alias("play"), count("*").alias("plays"))
            .select(
                "user_id", *unpack_struct("play", *USER_ATTRIBUTES), last_play, "plays"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.users.append(str(batch_id), batch_df)

    def read(self) -> DataFrame:
        return self.users.read().drop("revision")
