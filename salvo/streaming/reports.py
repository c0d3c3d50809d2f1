"""Structured Streaming over landed report files.

Report files land in one folder (one file per landed report file, rows
carrying lineage and ``loaded_at``). The file source picks them up in
landing order. Lines read twice share their lineage, so de-duplication keys on
(source_file, source_row_number) and keeps every key it has seen: no report is
ever dropped for lateness, whatever its event date or landing time. The state
holds only the keys; a stream that runs for long should keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``), outside executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from salvo.operators.reference import build_weapon_reference
from salvo.operators.silver import COUNT_COLUMNS, SILVER_COLUMNS, build_silver_attacks
from salvo.session import stored
from salvo.sources.bronze import LINEAGE_KEY, REPORT_COLUMNS

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row_number", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
)

# Most bytes of landed files in one micro-batch, if no number of files is asked for. A single larger file is a batch of its own.
BATCH_BYTES = 256 << 20

# State partitions of a new stream: one for so many bytes of its landed files, but not fewer than the least.
# Every batch rewrites each partition's files, which takes longer than the keys of a small one.
STATE_BYTES = 32 << 20
LEAST_STATE_PARTITIONS = 12
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_TYPES = dict.fromkeys((*COUNT_COLUMNS, "source_row_number", "area_count"), T.LongType()) | {"weapon_reference_match": T.BooleanType()}
SILVER_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in SILVER_COLUMNS])


def landed_reports(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed report rows, oldest files first.

    Each micro-batch costs some seconds however little it holds, and report files are small. So a
    batch takes files by volume, unless ``files_per_trigger`` sets their number.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option(*limit)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def unique_lines(stream: DataFrame) -> DataFrame:
    """One row per lineage pair over the whole stream."""
    projected = stream.select(
        F.col("source_file"),
        F.col("source_row_number"),
        F.col("loaded_at"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REPORT_COLUMNS],
    )
    return projected.dropDuplicates(list(LINEAGE_KEY))


def state_partitions(spark: SparkSession, landing_dir: str) -> int:
    """Partitions for the state of a stream over ``landing_dir``, at most as many as the session's shuffles have."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    by_volume = system.getContentSummary(folder).getLength() // STATE_BYTES
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max(by_volume, LEAST_STATE_PARTITIONS))


def run_to_end(spark: SparkSession, writer: DataStreamWriter, landing_dir: str) -> None:
    """Start a stream writer with the available-now trigger and wait until it has drained the input.

    A stream copies the session's settings when it starts, and a restarted one keeps the state
    partitions of its checkpoint. So the session's own setting is changed for the start only.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions(spark, landing_dir))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_silver_attacks(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the silver fact of newly landed files to ``output_dir``; returns the table.

    Each batch of new lines goes through the same build as a full refresh, in the caller's
    session: that of a stream with state doesn't fit its plans to the data. Progress
    and de-duplication state live in ``checkpoint_dir``. A batch has its own folder, so a
    batch repeated after a stop replaces its rows instead of adding them again.
    """
    reference = build_weapon_reference(catalog)

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = stored(batch, "landed-lines", spark)
        build_silver_attacks(lines, reference, aliases).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    lines = unique_lines(landed_reports(spark, landing_dir, files_per_trigger))
    run_to_end(spark, lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append), landing_dir)
    return spark.read.schema(SILVER_SCHEMA).option("recursiveFileLookup", True).parquet(output_dir)


def silver_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    aliases: DataFrame,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Silver rows of the landed files as a stream, for marts that are kept up to date from it.

    The silver table between the two streams is kept below ``checkpoint_dir``.
    """
    silver_dir = f"{checkpoint_dir}/silver"
    stream_silver_attacks(spark, landing_dir, catalog, aliases, silver_dir, f"{checkpoint_dir}/landing", files_per_trigger)
    source = spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    return source.parquet(silver_dir)
