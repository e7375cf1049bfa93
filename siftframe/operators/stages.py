"""Cleaning pipelines defined as lists of stages, which can be applied to a table or audited per stage in one pass."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.reshaping import aggregate, project


@dataclass(frozen=True)
class Stage:
    """One step of a cleaning pipeline, defined by SQL expressions over the pipeline's input.

    ``keep`` is a filter predicate applied to the rows that passed earlier stages. ``columns`` maps every output
    column of the stage to its expression, which must represent missing values as null.
    """

    name: str
    columns: Mapping[str, str]
    keep: str = "true"


def apply_stages(df: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply the filters of all stages and select the output columns of the last one."""
    return project(
        df.filter(sql.all_of([stage.keep for stage in stages])), stages[-1].columns
    )


def stages_passed_sql(stages: Sequence[Stage]) -> str:
    """Build a SQL expression for the number of stages a row passes before it is filtered out."""
    first_failure = " ".join(
        f"WHEN ({stage.keep}) IS NOT TRUE THEN {i}" for i, stage in enumerate(stages)
    )
    return f"CASE {first_failure} ELSE {len(stages)} END"


def audit_stages(df: DataFrame, stages: Sequence[Stage], entity: str) -> DataFrame:
    """Report n_rows, n_entities (distinct values of ``entity``), n_columns and n_missing_cells after each stage.

    Each row is tagged with the number of stages it passes, so the whole audit needs only one scan and one shuffle.
    """
    # Group columns that appear in the same set of stages, so each null check is evaluated only once.
    null_checks_by_stages = defaultdict(list)
    for column, expr in dict.fromkeys(
        item for stage in stages for item in stage.columns.items()
    ):
        stage_indices = tuple(
            i for i, stage in enumerate(stages) if stage.columns.get(column) == expr
        )
        null_checks_by_stages[stage_indices].append(f"({expr}) IS NULL")
    tagged_df = df.selectExpr(
        f"{sql.name(entity)} AS _entity",
        f"{stages_passed_sql(stages)} AS _survived",
        *[
            f"{sql.count_true(null_checks)} AS _gaps{j}"
            for j, null_checks in enumerate(null_checks_by_stages.values())
        ],
    )

    entity_aggregations, stage_structs = {}, []
    for i, stage in enumerate(stages):
        null_count = sql.sum_terms(
            [
                f"_gaps{j}"
                for j, stage_indices in enumerate(null_checks_by_stages)
                if i in stage_indices
            ]
        )
        entity_aggregations[f"rows{i}"] = f"count_if(_survived > {i})"
        entity_aggregations[f"gaps{i}"] = f"sum(IF(_survived > {i}, {null_count}, 0))"
        stage_structs.append(
            f"struct({i + 1} AS stage_no, {sql.text(stage.name)} AS stage, coalesce(sum(rows{i}), 0) AS n_rows,"
            f" count_if(rows{i} > 0) AS n_entities, {len(stage.columns)} AS n_columns,"
            f" coalesce(sum(gaps{i}), 0) AS n_missing_cells)"
        )
    totals_df = aggregate(tagged_df, ["_entity"], entity_aggregations).selectExpr(
        f"array({', '.join(stage_structs)}) AS stages"
    )
    return totals_df.selectExpr("inline(stages)")
