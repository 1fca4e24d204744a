"""Answer the questions typed into the spending assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators.questions import answer_questions, month_cells, month_splits, term_splits, understand
from spendgrid.operators.summaries import budget_line_shares
from spendgrid.session import run_folder
from spendgrid.sources.tables import read_ledger, read_questions


def answer_spend_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question with the figure that answers it.

    The details behind the answers are written beside each other in the run's folder: asked months by
    project (``months``), search terms by project and budget line (``terms``), and ``budget_lines`` with
    their shares.  All of them, and the answers, come from the ledger's monthly sums in ``cells``.
    """
    ledger, questions = read_ledger(spark, tables_dir), read_questions(spark, tables_dir)
    asked = understand(questions)
    folder = run_folder(spark, "question-details")
    month_cells(ledger).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    wanted = asked.where("month is not null").select("month", "year").distinct().withColumnsRenamed({"month": "m", "year": "y"})
    months = month_splits(cells)
    match = (months["month"] == wanted["m"]) & (wanted["y"].isNull() & months["latest"] | wanted["y"].eqNullSafe(months["year"]))
    months.join(wanted, match, "left_semi").write.parquet(f"{folder}/months")
    term_splits(ledger, asked.where("term is not null"), cells).write.parquet(f"{folder}/terms")
    budget_line_shares(cells).write.parquet(f"{folder}/budget_lines")
    return answer_questions(questions, ledger, cells, spark.read.parquet(f"{folder}/terms"))
