"""Pandas reference implementation of the cleaning pipeline, with constants hard-coded to catch library changes."""

import pandas as pd

DROPPED_COLUMNS = """id calculatedbathnbr finishedsquarefeet12 fullbathcnt heatingorsystemtypeid propertycountylandusecode
propertylandusetypeid propertyzoningdesc censustractandblock propertylandusedesc""".split()


def clean_with_pandas(
    df: pd.DataFrame, dense_columns: list[str] | None = None
) -> tuple[pd.DataFrame, pd.Series, list[str]]:
    """Return the cleaned rows, the step that drops each row (0 if kept), and the columns passing the sparsity filter.

    ``dense_columns`` is computed from the data unless it is provided.
    """
    is_single_unit = df.propertylandusetypeid.isin(
        [261, 262, 263, 264, 266, 268, 273, 276, 279]
    )
    has_rooms = (df.bedroomcnt > 0) & (df.bathroomcnt > 0)
    is_livable = has_rooms & (df.calculatedfinishedsquarefeet > 350) & ~(df.unitcnt > 1)
    if dense_columns is None:
        eligible_df = df[is_single_unit & is_livable]
        dense_columns = [
            column
            for column, n in eligible_df.count().items()
            if n >= round(0.5 * len(eligible_df))
        ]

    dense_df = df[dense_columns]
    fill_values = {
        "unitcnt": 1,
        "heatingorsystemdesc": "None",
        "lotsizesquarefeet": 7313,
        "buildingqualitytypeid": 6,
    }
    filled_df = dense_df.drop(columns=DROPPED_COLUMNS, errors="ignore").fillna(
        fill_values
    )
    required_columns_df = dense_df.reindex(columns=["fips", "taxvaluedollarcnt"])
    filled_df["county"] = [
        {6037: "Los_Angeles", 6059: "Orange"}.get(code, "Ventura")
        for code in required_columns_df.fips
    ]
    keep_masks = {
        1: is_single_unit,
        2: is_livable,
        3: dense_df.count(axis=1) >= round(0.7 * len(dense_columns)),
        5: required_columns_df.taxvaluedollarcnt < 5_000_000,
        6: filled_df.notna().all(axis=1),
    }
    dropped_at_step = pd.Series(0, df.index)
    for step, keep_mask in reversed(keep_masks.items()):
        dropped_at_step[~keep_mask] = step
    return filled_df[dropped_at_step == 0], dropped_at_step, dense_columns
