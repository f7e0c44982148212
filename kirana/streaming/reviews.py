"""Structured Streaming of new reviews into the product catalog.

Review files arrive in a folder in review order.  Each micro-batch keeps the
reviews it has not seen before (by review_id, so a replayed or re-delivered
review is never appended twice), records them under its batch id, and
publishes a new catalog snapshot: the imported documents with every review
received so far appended in (review_ts, review_id) order - so reviews that
arrive out of order still end up in order.

The streaming checkpoint holds progress; batch outputs are written in
overwrite mode under their batch id, so a replay replaces them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kirana.plans.catalog import append_reviews
from kirana.session import NOTHING_WRITTEN
from kirana.sources.store import TableStore

REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("review_ts", T.TimestampNTZType()),
])


class ReviewStream:
    """Append arriving reviews to a catalog and publish each new snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        catalog: DataFrame,
        store: TableStore,
        files_per_batch: int = 1,
        publish_every_batch: bool = True,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.catalog = catalog
        self.store = store
        self.files_per_batch = files_per_batch
        self.publish_every_batch = publish_every_batch
        self.reviews_dir = f"{store.root}/_stream/reviews"

    def received(self, before: int | None = None) -> DataFrame | None:
        try:
            schema = T.StructType([*REVIEW_FEED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
            df = self.spark.read.schema(schema).parquet(self.reviews_dir)
        except AnalysisException as error:
            # Only a history that does not exist yet is empty.
            if error.getCondition() not in NOTHING_WRITTEN:
                raise
            return None
        return df if before is None else df.where(F.col("batch_id") < before)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["review_id"])
        earlier = self.received(before=batch_id)
        if earlier is not None:
            # Only this batch's ids are looked up in the history of received reviews.
            hits = earlier.select("review_id").join(new.select("review_id"), "review_id", "left_semi")
            new = new.join(hits, "review_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{self.reviews_dir}/batch_id={batch_id}")
        if self.publish_every_batch:
            self.publish()

    def publish(self) -> None:
        reviews = self.received()
        if reviews is None:
            snapshot = self.catalog
        else:
            snapshot = append_reviews(self.catalog, reviews.drop("batch_id"))
        self.store.write_all(replace={"catalog": snapshot})

    def start(self, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        source = (
            self.spark.readStream.schema(REVIEW_FEED_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing_dir)
        )
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_to_end(self, checkpoint_dir: str) -> DataFrame:
        query = self.start(checkpoint_dir, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        if not self.publish_every_batch:
            self.publish()
        return self.store.read("catalog")
