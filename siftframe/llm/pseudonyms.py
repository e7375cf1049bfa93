"""Replace PII with format-preserving pseudonyms, in pure Spark SQL and without a shuffle."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.llm.expressions import let, matches, with_column_once
from siftframe.llm.feistel import permute
from siftframe.llm.identifiers import PII_PATTERNS, PiiPattern

# Spark redacts the values of config keys that contain "secret".
SECRET_CONFIG_KEY = "spark.siftframe.pseudonymSecret"
INSECURE_DEFAULT_KEY = "public key for trial runs"


def get_session_key(spark: SparkSession) -> str:
    """Return the key in ``spark.siftframe.pseudonymSecret``. If unset, warn and return an insecure default key."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can reverse these pseudonyms.",
            stacklevel=2,
        )
    return key or INSECURE_DEFAULT_KEY


def pseudonymise(
    docs: DataFrame,
    key: str,
    text: str = "text",
    identifiers: Sequence[PiiPattern] = PII_PATTERNS,
) -> DataFrame:
    """Replace each valid identifier in ``text`` with a pseudonym, and list the PII types in ``replaced_kinds``.

    The defaults are e-mail addresses, bank accounts, cards, social security and phone numbers, IPv4 addresses, and
    dates from 1900 to 2099. A pseudonym is a valid value of the same format. For a given key, the mapping is one-to-one
    and deterministic across documents and runs. Matches that fail validation, such as a number with a wrong check
    digit or 30 February, are left unchanged.

    Rows are processed independently. Null and empty texts are unchanged and have no ``replaced_kinds``. A digest of
    the key is embedded in the query plan, so treat plans and event logs as being as sensitive as the key itself.
    """
    return _replace_pii(docs, key, text, identifiers, inverse=False)


def depseudonymise(
    docs: DataFrame,
    key: str,
    text: str = "text",
    identifiers: Sequence[PiiPattern] = PII_PATTERNS,
) -> DataFrame:
    """Reverse :func:`pseudonymise`. Days and months get their standard width: 1/5/2020 is restored as 01/05/2020."""
    return _replace_pii(docs, key, text, identifiers, inverse=True)


def _replace_pii(
    docs: DataFrame,
    key: str,
    text: str,
    identifiers: Sequence[PiiPattern],
    inverse: bool,
) -> DataFrame:
    if not key or not identifiers:
        raise ValueError("Pseudonyms take a key and at least one kind of identifier.")
    # An identifier must not be part of a longer word or number, except that a time may follow a date.
    alternatives = "|".join(identifier.pattern for identifier in identifiers)
    pattern = rf"(?<![A-Za-z0-9])(?:{alternatives})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
    cases = " ".join(
        f"WHEN found RLIKE {sql.text(f'^(?:{identifier.pattern})$')} THEN {_build_replacement(identifier, key, inverse)}"
        for identifier in identifiers
    )
    unchanged = "struct(found AS written, CAST(NULL AS STRING) AS kind)"
    text_sql = sql.name(text)
    temp_col = unique_column_name(docs, "replacements")

    # Every identifier contains a digit or an at sign, and prefiltering on those is much faster than the full regex.
    candidates = f"IF({text_sql} RLIKE '[0-9@]', {matches(text_sql, pattern)}, array())"
    replacements = (
        f"transform({candidates}, found -> coalesce(CASE {cases} END, {unchanged}))"
    )
    segments = f"split({text_sql}, {sql.text(pattern)})"
    rejoined = f"concat_ws('', zip_with({segments}, {temp_col}.written, (gap, written) -> concat_ws('', gap, written)))"
    output_cols = {
        text: expr(f"IF(size({temp_col}) = 0, {text_sql}, {rejoined})"),
        "replaced_kinds": expr(f"array_compact({temp_col}.kind)"),
    }
    return (
        with_column_once(docs, temp_col, expr(replacements))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _build_replacement(identifier: PiiPattern, key: str, inverse: bool) -> str:
    """Build SQL for the pseudonym and PII type of the match ``found``, or null if it fails validation."""
    kind = sql.text(identifier.kind)
    permuted = permute(
        identifier.fields,
        identifier.radices,
        f"{kind} || {identifier.tweak}",
        key,
        inverse,
    )
    replacement = f"struct({let(identifier.pseudonym, moved=permuted)} AS written, {kind} AS kind)"
    return let(f"IF({identifier.is_valid}, {replacement}, NULL)", **identifier.parts)
