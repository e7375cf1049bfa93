"""SQL expressions for tail probabilities, used to convert test statistics to p-values.

Spark SQL has no special functions, but it bundles Commons Math and can call it via ``reflect``. This keeps statistical
tests lazy and lets them run once per group on the executors. Each argument is a SQL expression; nulls propagate.
"""

SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Probabilities below this are flushed to 0, since doubles lose precision near underflow.
MIN_PROBABILITY = "1e-300D"

# Above this many degrees of freedom, a corrected normal tail is more accurate than the incomplete beta function.
LARGE_DOF_THRESHOLD = "1e7D"


def normal_tail(z: str) -> str:
    """Return P(Z > z) for a standard normal Z."""
    return _flush_to_zero(
        f"{_call_special_function('Erf', 'erfc', f'({z}) / sqrt(2D)')} / 2"
    )


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return P(X > statistic) for a chi-square X, or 1 if there are zero degrees of freedom."""
    tail = _call_special_function(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2D", f"({statistic}) / 2D"
    )
    return f"IF(({dof}) = 0, 1D, {_flush_to_zero(tail)})"


def student_t_two_sided(t: str, dof: str) -> str:
    """Return P(|T| > |t|) for Student's T."""
    t_squared = f"pow({t}, 2)"
    half_dof = f"({dof}) / 2D"
    normal_approx = _call_special_function(
        "Erf", "erfc", f"sqrt((({dof}) - 0.5D) * log1p({t_squared} / ({dof})) / 2)"
    )
    central_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"{t_squared} / (({dof}) + {t_squared})",
        "0.5D",
        half_dof,
    )
    tail_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"({dof}) / (({dof}) + {t_squared})",
        half_dof,
        "0.5D",
    )
    return _flush_to_zero(
        f"CASE WHEN ({dof}) < 1 THEN NULL WHEN ({dof}) > {LARGE_DOF_THRESHOLD} THEN {normal_approx}"
        f" WHEN {t_squared} < 1 THEN 1 - {central_prob} ELSE {tail_prob} END"
    )


def _call_special_function(class_name: str, method_name: str, *args: str) -> str:
    all_not_null = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    double_args = ", ".join(f"CAST({arg} AS DOUBLE)" for arg in args)
    return f"IF({all_not_null}, CAST(reflect('{SPECIAL_FUNCTIONS}.{class_name}', '{method_name}', {double_args}) AS DOUBLE), NULL)"


def _flush_to_zero(probability: str) -> str:
    return f"transform(array({probability}), p -> IF(p < {MIN_PROBABILITY}, 0D, p))[0]"
