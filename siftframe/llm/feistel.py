"""A keyed permutation of mixed-radix numbers in Spark SQL, using the alternating Feistel network of FFX.

See Bellare, Rogaway and Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010). The fields at
even and odd indices form the two halves. Each round adds a keyed hash of one half to every field of the other,
modulo that field's radix. Every field therefore stays in range, and reversing the rounds inverts the permutation.
"""

import hashlib

from siftframe.llm.expressions import let

ROUNDS = 10


def permute(
    fields: str, radices: str, tweak: str, key: str, inverse: bool = False
) -> str:
    """Build a SQL expression that bijectively maps an ``ARRAY<INT>`` with ``0 <= fields[i] < radices[i]`` to another.

    ``tweak`` is a SQL string expression; each of its values selects an independent permutation under the same key.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    round_indices, sign = (
        (f"sequence({ROUNDS - 1}, 0)", "-")
        if inverse
        else (f"sequence(0, {ROUNDS - 1})", "+")
    )
    offset = "CAST(conv(substr(sha2(concat_ws('|', prefix, turn, at, other_half), 256), 1, 15), 16, 10) AS BIGINT)"
    shifted_field = f"CAST(pmod(field {sign} {offset}, bounds[at]) AS INT)"
    round_expr = let(
        f"transform(state, (field, at) -> IF(at % 2 = turn % 2, {shifted_field}, field))",
        other_half=_join_with_commas(
            "filter(state, (field, at) -> at % 2 != turn % 2)"
        ),
    )
    return let(
        f"aggregate({round_indices}, {fields}, (state, turn) -> {round_expr})",
        bounds=radices,
        prefix=f"concat_ws('|', '{key_digest}', {tweak}, {_join_with_commas('bounds')})",
    )


def _join_with_commas(array_expr: str) -> str:
    return f"concat_ws(',', CAST({array_expr} AS ARRAY<STRING>))"
