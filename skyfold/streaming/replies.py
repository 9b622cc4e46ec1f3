"""Load provider replies continuously as they land.

``stream_ingest`` runs the batch loader on each micro-batch. The loader skips replies
already in its ledger, so a replayed micro-batch or a reply landing twice appends nothing; the checkpoint records
which files were read, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfold import schemas
from skyfold.plans import ingest as I
from skyfold.sources import storage
from skyfold.streaming import sinks


def responses_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed reply files under ``source`` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(schemas.RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_ingest(
    store: I.RawStore, source: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each micro-batch's new replies to raw; its load time is its latest request time.

    The micro-batch is first written to an incoming folder named by its batch id (a replay
    rewrites the same folder), and the batch loader runs on that stable copy.
    """
    spark = store.spark
    store.ensure()

    def sink(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{store.root}/_incoming/batch={batch_id:012d}"
        replies = storage.materialize(batch, incoming)
        load_time = replies.agg(F.max("requested_at")).first()[0]
        if load_time is not None:
            I.ingest_responses(store, replies, load_time)
        storage.remove_own_folder(spark, incoming)

    return (
        responses_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{store.root}/_checkpoints/ingest")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def appended_rows(store: I.RawStore) -> DataFrame:
    """Rows the store appended, with the reply each came from."""
    ledger = store.ledger().where(F.col("id").isNotNull()).select("response_id", "id")
    return ledger.join(store.loaded(), "id").select("response_id", *schemas.RAW_COLUMNS)


REJECT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("outcome", T.StringType()), T.StructField("n_rejects", T.LongType())]
)


def start_rejects_by_reason(
    spark: SparkSession, source: str, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running count of distinct rejected replies per outcome.

    Replies are de-duplicated on ``response_id`` in streaming state, so a reply landing
    again, in the same or a later micro-batch, counts once.
    """
    table = f"{root}/rejects_by_reason"
    parsed = I.parse_replies(responses_stream(spark, source, max_files_per_trigger))
    counts = parsed.where(F.col("outcome") != schemas.LOADED).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_rejects")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.replace(batch, table, batch_id)

    return (
        counts.writeStream.outputMode("complete").foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/rejects_by_reason")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_served(spark, f"{root}/rejects_by_reason", REJECT_COUNTS_SCHEMA)
