"""Ingest an externally produced raw CSV extract of the wide property table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.functions.columns import numeric_columns
from siftframe.functions.literals import create_literal_df
from siftframe.operators.reshaping import with_expressions, project, select_columns
from siftframe.operators.scaling import Scaling
from siftframe.operators.stages import stages_passed_sql
from siftframe.plans.acquisition import SOURCE_TABLES, assemble_properties
from siftframe.plans.homes import CleaningRules, fit_cleaning
from siftframe.plans.inputs import AREA, LOT, TAX_VALUE
from siftframe.runtime.sizes import repartition_if_small
from siftframe.runtime.workspace import materialize, resolve_output_path
from siftframe.sources.catalog import load_table, load_tables
from siftframe.sources.csv_lines import infer_types, parse_lines
from siftframe.sources.schemas import WIDE_PROPERTIES
from siftframe.sources.versions import VersionedFolder, publish, read_published

EXTRACT = "saved_copy_lines"

LINE_COLUMNS = ("line", "outcome", "dropped_at", "reason")
SHOWN_MEASURES = {
    "logerror": "logerror_scaled",
    AREA: "area_scaled",
    LOT: "lot_scaled",
    TAX_VALUE: "value_scaled",
}


def load_saved_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of the extract against the declared schema, and cast the valid ones to its types.

    Saves the typed ``rows`` and a ``quarantine`` table of malformed lines with their raw text and rejection reason.
    Returns every data line with its status.
    """
    parsed = materialize(
        parse_lines(
            repartition_if_small(load_table(spark, data_dir, EXTRACT)), WIDE_PROPERTIES
        )
    )
    tables = {
        "rows": select_columns(
            parsed.filter("status = 'ok'"), ["line_id", *WIDE_PROPERTIES.names]
        ),
        "quarantine": select_columns(
            parsed.filter("status != 'ok'"), ["line_id", "line", "status", "reason"]
        ),
    }
    publish(spark, resolve_output_path(spark, output_dir, "loaded_extract"), tables)
    return parsed.drop("line", "reason")


def infer_saved_copy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract column's type from all of its values; one nonconforming value makes it a string column."""
    return infer_types(
        repartition_if_small(load_table(spark, data_dir, EXTRACT)),
        WIDE_PROPERTIES.names,
    )


def fit_on_history(history_df: DataFrame, rules: CleaningRules) -> dict[str, DataFrame]:
    """Fit the ``surviving`` columns and the ``scaling`` of the cleaned historical data, for use on later extracts."""
    spark = history_df.sparkSession
    homes, surviving = fit_cleaning(history_df, rules)
    return {
        "surviving": create_literal_df(
            spark, [{"columns": surviving}], "columns ARRAY<STRING>"
        ),
        "scaling": Scaling.min_max(
            homes, numeric_columns(homes, exclude=["parcelid"])
        ).to_table(spark),
    }


def classify_lines(
    parsed: DataFrame, rules: CleaningRules, surviving: Sequence[str]
) -> DataFrame:
    """Apply the cleaning rules to each parsed line without filtering any out, recording results in ``LINE_COLUMNS``.

    ``outcome`` is the parse status of a malformed line, 'dropped' with the stage number in ``dropped_at``, or 'ready'.
    """
    stages = [*rules.selection(parsed), *rules.repairs(parsed, surviving)]
    annotated = with_expressions(
        parsed,
        {
            "_step": f"IF(status = 'ok', nullif({stages_passed_sql(stages)}, {len(stages)}), NULL)"
        },
    )
    drop_reasons = {
        index: f"removed by the step {stage.name}" for index, stage in enumerate(stages)
    }
    outcome_exprs = {
        "outcome": "CASE WHEN status != 'ok' THEN status WHEN _step IS NULL THEN 'ready' ELSE 'dropped' END",
        "dropped_at": "_step + 1",
        "reason": f"coalesce(reason, {sql.map_codes('_step', drop_reasons)})",
    }
    return project(
        annotated,
        {"line_id": "line_id", "line": "line", **outcome_exprs, **stages[-1].columns},
    )


def prepare_new_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refit: bool = False,
) -> DataFrame:
    """Clean and scale a new extract with the parameters fitted on historical data, and return each line's outcome.

    The parameters are saved on the first run, or with ``refit``; later runs do not read the historical data. Saves
    the scaled ``ready`` rows and a ``quarantine`` table of malformed and dropped lines with their raw text and reason.
    """
    rules = CleaningRules()
    fit_path = resolve_output_path(spark, output_dir, "history_fit")
    if refit or not VersionedFolder(spark, fit_path).exists():
        publish(
            spark,
            fit_path,
            fit_on_history(
                assemble_properties(load_tables(spark, data_dir, SOURCE_TABLES)), rules
            ),
        )
    fitted = read_published(spark, fit_path, ["surviving", "scaling"])

    parsed = materialize(
        parse_lines(
            repartition_if_small(load_table(spark, data_dir, EXTRACT)), WIDE_PROPERTIES
        )
    )
    lines = Scaling.from_table(fitted["scaling"]).transform(
        classify_lines(parsed, rules, fitted["surviving"].first().columns)
    )
    tables = {
        "ready": lines.filter("outcome = 'ready'").drop(*LINE_COLUMNS),
        "quarantine": lines.filter("outcome != 'ready'").select(
            "line_id", *LINE_COLUMNS
        ),
    }
    publish(spark, resolve_output_path(spark, output_dir, "prepared_extract"), tables)

    output_exprs = {"county": "county"} | {
        alias: column if column in lines.columns else sql.double(None)
        for column, alias in SHOWN_MEASURES.items()
    }
    masked_exprs = [
        f"IF(outcome = 'ready', {expr}, NULL) AS {alias}"
        for alias, expr in output_exprs.items()
    ]
    return lines.selectExpr(
        "line_id", "outcome", "dropped_at", "parcelid", *masked_exprs
    )
