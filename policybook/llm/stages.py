"""Run corpus pipeline stages with checkpoints, so a restart resumes at the interrupted stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from policybook.functions.sketches import checksum
from policybook.llm.sources import read_corpus_table
from policybook.llm.tasks import freeing_shuffle_files
from policybook.operators.frames import union_all
from policybook.sources.scratch import scratch_scope
from policybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def run_stages(
    stages: Stages, source: str, warehouse: Warehouse, side_tables: Sequence[str] = ()
) -> DataFrame:
    """Run the stages in order on the ``documents`` table of ``source`` and return the final result.

    Each result is published under its stage's name, and the stage's scratch tables are deleted
    immediately. A stage is skipped if the warehouse already has its result for the same upstream
    stages and the same input files of ``documents`` and ``side_tables``. Code and configuration
    changes are not detected and require a new warehouse.
    """
    spark = warehouse.spark
    docs, *side_dfs = (
        read_corpus_table(spark, source, n) for n in ("documents", *side_tables)
    )
    lineage = [_files_checksum(table) for table in (docs, *side_dfs)]
    for name, stage in stages:
        lineage = [*lineage, name]
        with warehouse.transaction() as txn:
            if txn.progress.get(name) != lineage:
                logger.info("running the stage %s", name)
                with scratch_scope(spark):
                    result = stage(spark, docs, source)
                    with freeing_shuffle_files(spark):
                        txn.replace({name: result})
                txn.progress[name] = lineage
        docs = txn.read(name)
    return docs


def build_stage_report(stages: Stages, source: str, warehouse: Warehouse) -> DataFrame:
    """Return row and character counts for the input (step 0) and for each stage's output."""

    def compute_stats(step: int, name: str, df: DataFrame) -> DataFrame:
        text_length = length("text") if "text" in df.columns else lit(None).cast("int")
        return df.select(
            lit(step).alias("step"),
            lit(name).alias("name"),
            count("*").alias("rows"),
            F.sum(text_length).alias("characters"),
        )

    snapshot = warehouse.snapshot()
    tables = [("documents", read_corpus_table(warehouse.spark, source, "documents"))]
    tables += [(name, snapshot.read(name)) for name, _ in stages]
    return union_all(
        compute_stats(step, *table) for step, table in enumerate(tables)
    ).orderBy("step")


def _files_checksum(table: DataFrame) -> str:
    files = table.select(table.metadataColumn("_metadata").alias("file"))
    metadata_columns = [
        "file.file_path",
        "file.file_size",
        "file.file_modification_time",
    ]
    return files.agg(checksum(metadata_columns, lit(True))).first()[0]
