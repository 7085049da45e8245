"""Chat formatting: sort each conversation's turns, repair their roles at minimum cost, and render them.

No task holds more than ``MAX_TURNS_PER_PART`` turns of one conversation. Longer conversations are split
into parts, each summarised as a small cost matrix. A shortest-path search over the matrices determines
the automaton state at each boundary, so the parts can be repaired and rendered independently.
"""

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from farelane.llm.chat.rendering import ChatTemplate, render
from farelane.llm.chat.repair import START_STATE, RepairCosts, RoleRepair, TurnAutomaton
from farelane.llm.core.batches import batch_udf, decode_strings
from farelane.llm.core.documents import (
    collect_sorted_structs,
    materialize,
    expand_struct,
)
from farelane.operators.joins import join_lookup, join_null_safe
from farelane.operators.ordering import with_position
from farelane.workspace import pin

MAX_TURNS_PER_PART = 4096

DEFAULT_AUTOMATON = TurnAutomaton()
DEFAULT_COSTS = RepairCosts()
DEFAULT_TEMPLATE = ChatTemplate()

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_COUNT_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "repair_cost")
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "trained_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)


def format_conversations(
    turns_df: DataFrame,
    automaton: TurnAutomaton = DEFAULT_AUTOMATON,
    costs: RepairCosts = DEFAULT_COSTS,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) as one row per ``conv_id`` and ``part``.

    A conversation of up to ``part_turns`` turns has only part 0; longer ones are split into parts that
    concatenate to the full transcript. Each row contains the rendered ``text``, the message ``roles``,
    the character offsets of the trained role's content (``trained_spans``), and repair counts and cost.

    Roles are trimmed and lowercased before matching; null or unknown roles get the lowest-cost role.
    Null text is treated as empty. Null turn numbers sort last, and ties are broken by the automaton's
    role order, then by text. Turns are deduplicated, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    repair = RoleRepair(automaton, costs)
    normalized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.zeroifnull(
            F.array_position(F.lit(list(automaton.roles)), F.lower(F.trim("role")))
        ).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    long_ids_df = pin(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .select("conv_id")
    )
    if long_ids_df.isEmpty():
        parts_df = _build_single_part_conversations(normalized_df)
    else:
        short_df, long_df = (
            join_lookup(normalized_df, long_ids_df, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        parts_df = _build_single_part_conversations(short_df).unionByName(
            _split_long_conversations(long_df, repair, part_turns)
        )
    render_udf = batch_udf(
        partial(_render_parts, repair, template),
        from_arrow_type(_RENDERED_TYPE).toDDL(),
    )
    formatted_df = expand_struct(
        parts_df, render_udf("turns.role", "turns.text", "entry", "exit")
    )
    return formatted_df.select("conv_id", "part", *_RENDERED_TYPE.names)


def _build_single_part_conversations(turns_df: DataFrame) -> DataFrame:
    parts_df = _collect_turns(turns_df.withColumn("part", F.lit(0).cast("long")))
    return parts_df.withColumns(
        {"entry": F.lit(START_STATE), "exit": F.lit(None).cast("int")}
    )


def _split_long_conversations(
    turns_df: DataFrame, repair: RoleRepair, part_turns: int
) -> DataFrame:
    # Materialize the sorted rows so the generated ids preserve the sort order even if an executor fails.
    sorted_df = materialize(
        turns_df.distinct()
        .orderBy("conv_id", *_TURN_SORT_COLUMNS)
        .withColumn("order", F.monotonically_increasing_id())
    )
    numbered_df = with_position(sorted_df, "order", ["conv_id"])
    parts_df = materialize(
        _collect_turns(
            numbered_df.withColumn("part", F.expr(f"row_position DIV {part_turns:d}"))
        )
    )

    transfer_costs = batch_udf(
        partial(_compute_transfer_costs, repair), "array<double>"
    )("turns.role")
    chains_df = (
        parts_df.withColumn("transfer", transfer_costs)
        .groupBy("conv_id")
        .agg(collect_sorted_structs(["part", "transfer"]).alias("chain"))
    )
    boundary_udf = batch_udf(
        partial(_compute_boundary_states, repair),
        "array<struct<part long, entry int, exit int>>",
    )
    return join_null_safe(
        parts_df,
        chains_df.select("conv_id", F.inline(boundary_udf("chain.transfer"))),
        ["conv_id", "part"],
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")
    )


def _compute_transfer_costs(repair: RoleRepair, roles: pa.Array) -> pa.Array:
    return pa.array(
        [repair.transfer_costs(role_ids).ravel() for role_ids in roles.to_pylist()],
        pa.list_(pa.float64()),
    )


def _compute_boundary_states(repair: RoleRepair, chains: pa.Array) -> pa.Array:
    entry_states = [
        repair.borders(chain.values.flatten().to_numpy())[:-1] for chain in chains
    ]
    parts = [
        list(zip(range(len(states)), states, [*states[1:], None], strict=True))
        for states in entry_states
    ]
    return pa.array(
        parts,
        pa.list_(
            pa.struct({"part": pa.int64(), "entry": pa.int32(), "exit": pa.int32()})
        ),
    )


def _render_parts(
    repair: RoleRepair,
    template: ChatTemplate,
    roles: pa.Array,
    texts: pa.Array,
    entries: pa.Array,
    exits: pa.Array,
) -> pa.Array:
    get_plan, rows = cache(repair.plan), []
    for role_ids, contents, entry_state, exit_state in zip(
        roles, texts, entries.to_pylist(), exits.to_pylist(), strict=True
    ):
        plan = get_plan(tuple(role_ids.as_py()), entry_state, exit_state)
        transcript = render(
            decode_strings(contents.values),
            plan,
            template,
            entry_state == START_STATE,
            exit_state is None,
        )
        rows.append(
            {
                "text": "".join(transcript.pieces),
                "roles": transcript.roles,
                "trained_spans": transcript.trained_spans,
                "n_turns": len(plan.moves),
                "n_merged": sum(edit.merged for edit in plan.moves),
                "n_relabelled": sum(edit.relabelled for edit in plan.moves),
                "n_inserted": sum(len(edit.inserted) for edit in plan.moves)
                + len(plan.closing),
                "repair_cost": plan.cost,
            }
        )
    return pa.array(rows, _RENDERED_TYPE)
