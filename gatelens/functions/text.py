"""Column expressions that derive features from command lists and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def command_tokens(commands: Column) -> Column:
    """Split on ``|``, keeping empty tokens. Null or empty input yields an empty array."""
    return F.when(commands != "", F.split(commands, r"\|")).otherwise(
        F.array().cast("array<string>")
    )


def entropy_bits(tokens: Column) -> Column:
    """Compute the Shannon entropy of the token frequencies, exactly 0 for fewer than two distinct tokens.

    Uses ``log2(n) - sum(c * log2(c)) / n`` over the token counts ``c``. The counts are run lengths from a single pass
    over the sorted tokens, so the cost is O(n log n). The pass is skipped if the tokens are all equal or all distinct.
    """

    def make_state(
        token: Column, run_length: Column, n_seen: Column, weighted_sum: Column
    ) -> Column:
        return F.struct(
            token.alias("token"),
            run_length.alias("run"),
            n_seen.alias("seen"),
            weighted_sum.alias("weight"),
        )

    def sum_with_current_run(acc: Column) -> Column:
        return F.when(
            acc["run"] > 1, acc["weight"] + acc["run"] * F.log2(acc["run"])
        ).otherwise(acc["weight"])

    def update_state(acc: Column, token: Column) -> Column:
        n_seen = acc["seen"] + 1
        extended_run = make_state(token, acc["run"] + 1, n_seen, acc["weight"])
        return F.when(token == acc["token"], extended_run).otherwise(
            make_state(token, F.lit(1.0), n_seen, sum_with_current_run(acc))
        )

    def finish(acc: Column) -> Column:
        return F.when(
            acc["run"] < acc["seen"],
            F.log2(acc["seen"]) - sum_with_current_run(acc) / acc["seen"],
        ).otherwise(0.0)

    zero = F.lit(0.0)
    n_distinct = F.size(F.array_distinct(tokens))
    entropy = F.aggregate(
        F.sort_array(tokens),
        make_state(F.lit(None).cast("string"), zero, zero, zero),
        update_state,
        finish,
    )
    return (
        F.when(n_distinct.isin(0, 1), zero)
        .when(n_distinct == F.size(tokens), F.log2(n_distinct))
        .otherwise(entropy)
    )


def bearing_degrees(name: Column) -> Column:
    """Hash a non-empty name to a deterministic compass bearing.

    Uses a base-31 polynomial hash of the name's UTF-16 code units, modulo 2**32 and then modulo 360.
    """
    code_units = F.regexp_extract_all(
        F.hex(F.encode(name, "UTF-16BE")), F.lit("(.{4})")
    )
    name_hash = F.aggregate(
        code_units,
        F.lit(0).cast("long"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("long"))
        % 2**32,
    )
    return (name_hash % 360).cast("int")
