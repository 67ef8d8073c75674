"""Resumable full refresh of all tables from the raw datasets."""

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally import schemas
from playtally.operators.summaries import union_by_name
from playtally.plans.analysis import run_analysis
from playtally.plans.figures import run_figures
from playtally.plans.warehouse import run_warehouse
from playtally.sources import files
from playtally.sources.results import Figures, Results, TableFolder, row_counts
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: its job, a reader for its output directory, and its output table names."""

    run: Callable[[SparkSession, str, str], DataFrame]
    open: Callable[[SparkSession, str], TableFolder]
    tables: Iterable[str]


STAGES = {
    "warehouse": Stage(run_warehouse, Warehouse, schemas.WAREHOUSE_SCHEMAS),
    "analysis": Stage(run_analysis, Results, schemas.RESULT_SCHEMAS),
    "figures": Stage(run_figures, Figures, schemas.FIGURE_SCHEMAS),
}


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    until: str = "figures",
) -> DataFrame:
    """Run the stages through ``until`` and return the row count of each output table.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage. A new ID restarts
    from the beginning and abandons any incomplete run, so outputs of two runs are never mixed.
    """
    stage_names = list(STAGES)[: list(STAGES).index(until) + 1]
    progress_path = f"{output_dir}/progress.json"
    progress = files.read_json(spark, progress_path)
    if progress is None or progress["run_id"] != run_id:
        progress = {"run_id": run_id, "finished": []}
        files.write_json(spark, progress_path, progress)

    counts, source_dir = [], input_dir
    for name in stage_names:
        stage = STAGES[name]
        target_dir = f"{output_dir}/{name}"
        if name in progress["finished"]:
            log.info("run %s: stage %s is already finished", run_id, name)
        else:
            stage.run(spark, source_dir, target_dir)
            progress["finished"].append(name)
            files.write_json(spark, progress_path, progress)
        stage_counts = row_counts(stage.open(spark, target_dir), stage.tables)
        counts.append(stage_counts.select(lit(name).alias("stage"), "*"))
        source_dir = target_dir
    return union_by_name(*counts)
