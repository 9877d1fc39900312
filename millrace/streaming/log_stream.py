"""Keeping the execution log up to date from run facts read as streams.

Run facts arrive as files: runs and model results in separate folders, in any
order and in any number of micro-batches, with late repeated deliveries.  Both
folders are read with Structured Streaming and unioned into one stream of
fact envelopes, so a single ``foreachBatch`` sink sees every micro-batch:

1. the batch's facts are written to a fact store, one folder per batch id
   (a replayed batch overwrites its own folder, so replays add nothing), with the
   facts of a run always in the same bucket;
2. the runs the batch mentions are rebuilt from all their stored facts, read from
   their buckets only;
3. the rebuilt records are merged into the log on its key, which rewrites the
   buckets they are in (readers see the old or the new version, never a mix).

Progress is kept in the stream checkpoint, so a restart after a stop resumes
at the first unfinished batch and reaches the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from millrace import schemas
from millrace.plans import runlog
from millrace.sources.keyed_table import KeyedTable

#: Buckets of the fact store, by run.
FACT_BUCKETS = 16


def _envelopes(spark: SparkSession, jobs_dir: str, models_dir: str, max_files: int) -> DataFrame:
    jobs = (spark.readStream.schema(schemas.RUN_JOBS).option("maxFilesPerTrigger", max_files).parquet(jobs_dir))
    models = (spark.readStream.schema(schemas.RUN_MODELS).option("maxFilesPerTrigger", max_files)
              .parquet(models_dir))
    job_struct = F.struct(*[F.col(f.name) for f in schemas.RUN_JOBS.fields])
    model_struct = F.struct(*[F.col(f.name) for f in schemas.RUN_MODELS.fields])
    null_job = F.lit(None).cast(schemas.RUN_JOBS)
    null_model = F.lit(None).cast(schemas.RUN_MODELS)
    return jobs.select(F.col("invocation_id"), job_struct.alias("job"), null_model.alias("model")).unionByName(
        models.select(F.col("invocation_id"), null_job.alias("job"), model_struct.alias("model")))


class LogUpdater:
    """The ``foreachBatch`` body: store facts, rebuild touched runs, merge, write a version."""

    def __init__(self, store: str, log: KeyedTable, session_history: DataFrame, account_history: DataFrame):
        self.store = store.rstrip("/")
        self.log = log
        self.session_history = session_history
        self.account_history = account_history

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("invocation_id"), F.lit(FACT_BUCKETS)).cast("int"))
        batch.persist()
        for kind in ("job", "model"):
            facts = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*", "bucket").repartition("bucket")
            facts.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.store}/{kind}s/batch={batch_id}")
        touched = batch.select("invocation_id").distinct()
        buckets = [x.bucket for x in batch.select("bucket").distinct().collect()]

        def stored(kind: str, schema: StructType) -> DataFrame:
            facts = spark.read.schema(StructType([*schema, StructField("bucket", IntegerType())])).parquet(f"{self.store}/{kind}s")
            return facts.where(F.col("bucket").isin(buckets)).join(touched, "invocation_id", "left_semi").drop("bucket", "batch")

        facts = runlog.RunFacts.of(
            stored("job", schemas.RUN_JOBS), stored("model", schemas.RUN_MODELS), self.session_history, self.account_history)
        self.log.upsert(runlog.execution_log(facts))
        batch.unpersist()


def _table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work.rstrip('/')}/log", runlog.LOG_KEY)


def run_log_stream(spark: SparkSession, jobs_dir: str, models_dir: str, session_history: DataFrame,
                   account_history: DataFrame, work: str, max_files_per_trigger: int = 1000,
                   available_now: bool = True):
    """Start (or resume) the log stream; returns the ``StreamingQuery``.

    ``work`` holds the checkpoint, the fact store and the log versions; passing
    the same ``work`` after a stop resumes from the checkpoint.  A micro-batch
    takes all waiting files, up to ``max_files_per_trigger`` of each kind.
    """
    work = work.rstrip("/")
    updater = LogUpdater(f"{work}/facts", _table(spark, work), session_history, account_history)
    writer = (_envelopes(spark, jobs_dir, models_dir, max_files_per_trigger).writeStream
              .foreachBatch(updater).option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_log(spark: SparkSession, work: str) -> DataFrame | None:
    return _table(spark, work).read()
