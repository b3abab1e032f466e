"""Detect faults in conversation turns and repair each conversation at minimum cost.

Column expressions detect the faults and apply the edits. Python receives only a *shape* string with
one character per row, from which :mod:`reusetrace.llm.derivation` selects the edits, once per
distinct shape in a batch.

A long conversation is split into *parts* that are repaired by separate tasks. Each part first
computes its cost between every pair of grammar states. A tree aggregation of these costs then
resolves the state at each part boundary, so the edits exactly match those of the unsplit
conversation.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from reusetrace.functions.numeric import div
from reusetrace.llm.columns import (
    WHITE_SPACE,
    let,
    select_with_barrier,
    clean_text_column,
)
from reusetrace.llm.derivation import (
    DONE,
    END,
    MUST_GO,
    START,
    EditCosts,
    Move,
    as_one_step,
    chosen_moves,
    find_min_cost_moves,
    replay_edits,
    build_row_moves,
)
from reusetrace.plans.ordered import number_rows
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import broadcast_if_small

PART_TURNS = 1024
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)
_SOURCES_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "sources": _SOURCES_TYPE}
)


def repair_conversations(
    turns: DataFrame, *, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows, returning one row per conversation or part.

    Columns:
        conv_id, part, is_whole: ``part`` orders the output rows of a split conversation.
        gaps: Count of missing turn numbers; null on 64-bit overflow.
        blank, duplicate, truncated: Counts of rows that contain only whitespace, repeat the role
            and text of an earlier row, or lack a final ``.``, ``!`` or ``?``. Only a row's first
            matching fault is counted. Blank and duplicate rows are always deleted.
        illegal: Count of invalid role transitions between adjacent rows. Roles are compared by
            their first letter.
        cost, audit: Total edit cost and one letter per edit: Keep, Rerole, Delete, Insert. Ties
            on cost go to the repair whose audit sorts first.
        turns: Repaired turns as ``struct(role, text, source_turn)``. Inserted turns have empty
            text.

    Rows are ordered by ``turn`` (nulls first), then role, then text. A null role or text is treated
    as empty, rows with a null ``conv_id`` form one conversation, and a repeated row counts as a
    duplicate. Texts are never truncated, other columns are ignored, and empty input yields no rows.

    Args:
        part_turns: Maximum number of rows per part, at least 2. Does not affect the edits.
    """
    if costs.insert <= 0 or min(costs) < 0 or part_turns < 2:
        raise ValueError(
            "costs must not be negative, nor inserting free, nor parts below 2 turns"
        )
    moves = build_row_moves(costs)
    conv = F.struct("conv_id").alias("conv")
    role = clean_text_column("role").alias("role")
    text = clean_text_column().alias("text")
    rows = turns.select(conv, F.col("turn").cast("long"), role, text)
    long_convs = materialize(
        rows.groupBy("conv").count().where(F.col("count") > part_turns)
    )
    if long_convs.isEmpty():
        return _repair_parts(_group_whole_conversations(rows), moves)
    long_convs = broadcast_if_small(long_convs.select("conv"))
    whole_df = _group_whole_conversations(rows.join(long_convs, "conv", "anti"))
    split_df = _split_conversations(
        rows.join(long_convs, "conv", "semi"), moves, part_turns
    )
    return _repair_parts(whole_df, moves).union(_repair_parts(split_df, moves))


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    def flag_duplicates(keys: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, i: row.withField(
                "is_repeat", F.array_position(keys, keys[i]) <= i
            ),
        )

    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "rows"
    )
    conversations = rows.repartition("conv").groupBy("conv").agg(sorted_rows)
    parts = conversations.withColumns(
        {
            "rows": let(F.arrays_zip("rows.role", "rows.text"), flag_duplicates),
            "part": F.lit(0).cast("long"),
            "next_row": F.lit(None).cast("struct<turn: bigint, role: string>"),
        }
    )
    boundary_cols = {
        "entry": F.lit(START),
        "exit": F.lit(DONE),
        "is_whole": F.lit(True),
    }
    return _diagnose_parts(parts).withColumns(boundary_cols)


def _split_conversations(rows: DataFrame, moves: dict, part_turns: int) -> DataFrame:
    # Identical rows are interchangeable, so the partition ID is a safe tie-breaker for the sort.
    with_origin = rows.withColumn("origin", F.spark_partition_id())
    rows, chunks = number_rows(with_origin, ["conv", "turn", "role", "text", "origin"])
    first_seen = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(
        F.min("t").alias("first_t")
    )
    flagged = rows.join(
        first_seen.select("first_t"), F.col("t") == F.col("first_t"), "left"
    )
    part = div(F.col("t"), part_turns)
    row = F.struct("turn", "role", "text", F.isnull("first_t").alias("is_repeat"))
    part_rows = flagged.select("conv", part.alias("part"), row.alias("row"))
    next_rows = rows.where(F.col("t") % part_turns == 0).select(
        "conv", (part - 1).alias("part"), F.struct("turn", "role").alias("next_row")
    )
    parts = (
        part_rows.unionByName(next_rows, allowMissingColumns=True)
        .repartition("conv", "part")
        .groupBy("conv", "part")
        .agg(
            F.sort_array(F.collect_list("row")).alias("rows"),
            F.max("next_row").alias("next_row"),
        )
    )
    parts = materialize(_diagnose_parts(parts.where("size(rows) > 0")))

    @F.arrow_udf(from_arrow_type(_MOVES_TYPE))
    def compute_part_moves(shapes: pa.Array) -> pa.Array:
        steps = ([moves[symbol] for symbol in shape] for shape in shapes.to_pylist())
        return pa.array(map(as_one_step, steps), _MOVES_TYPE)

    part_moves = parts.select(
        "conv", "part", compute_part_moves("shape").alias("moves")
    )
    states = _resolve_boundary_states(part_moves, chunks.last // part_turns, part_turns)
    return parts.join(states, ["conv", "part"]).withColumn("is_whole", F.lit(False))


def _resolve_boundary_states(
    part_moves: DataFrame, last_part: int, fan_out: int
) -> DataFrame:
    """Return ``(conv, part, entry, exit)``, the boundary states of each part's optimal move."""

    def parse_steps(group: pa.ListScalar) -> list[list[Move]]:
        return [[Move(**move) for move in moves] for moves in group.as_py()]

    @F.arrow_udf(from_arrow_type(_MOVES_TYPE))
    def merge_steps(groups: pa.Array) -> pa.Array:
        return pa.array(
            [as_one_step(parse_steps(group)) for group in groups], _MOVES_TYPE
        )

    @F.arrow_udf(from_arrow_type(_MOVES_TYPE))
    def select_moves(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        boundaries = entries.to_pylist(), exits.to_pylist()
        return pa.array(
            map(chosen_moves, map(parse_steps, groups), *boundaries), _MOVES_TYPE
        )

    members = F.sort_array(F.collect_list(F.struct("part", "moves"))).alias("members")
    parent = div(F.col("part"), fan_out).alias("parent")
    groups = materialize(part_moves.groupBy("conv", parent).agg(members))
    if last_part < fan_out:
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(DONE)})
    else:
        parent_moves = groups.select(
            "conv", "parent", merge_steps("members.moves")
        ).toDF(*part_moves.columns)
        states = _resolve_boundary_states(
            parent_moves, last_part // fan_out, fan_out
        ).withColumnRenamed("part", "parent")
        groups = groups.join(states, ["conv", "parent"])
    path = F.arrays_zip(
        "members.part", select_moves("members.moves", "entry", "exit").alias("move")
    )
    return groups.select("conv", F.inline(path)).select(
        "conv", "part", "move.entry", "move.exit"
    )


def _diagnose_parts(parts: DataFrame) -> DataFrame:
    """Count the faults in each part's ``rows`` and compute its ``shape``."""

    def detect_fault(row: Column) -> Column:
        last_char = F.right(F.rtrim(row.text, F.lit(WHITE_SPACE)), F.lit(1))
        return let(
            last_char,
            lambda char: F.when(char == "", "blank")
            .when(row.is_repeat, "duplicate")
            .when(~char.isin(".", "!", "?"), "truncated"),
        )

    def to_shape_symbol(row: Column, fault: Column) -> Column:
        role = F.when(
            role_initial(row).isin("s", "u", "a"), role_initial(row)
        ).otherwise("o")
        fault_symbol = F.when(fault == "truncated", F.upper(role)).otherwise(MUST_GO)
        return F.when(fault.isNull(), role).otherwise(fault_symbol)

    def role_initial(row: Column) -> Column:
        return F.left(row.role, F.lit(1))

    def check_transition(row: Column, next_row: Column) -> Column:
        missing = F.greatest(next_row.turn.cast("decimal(20)") - row.turn - 1, F.lit(0))
        is_illegal = ~F.concat(role_initial(row), role_initial(next_row)).isin(
            _VALID_ROLE_TRANSITIONS
        )
        return F.struct(
            missing.try_cast("long").alias("missing"), is_illegal.alias("is_illegal")
        )

    def count_matches(array_col: str, target: str | bool) -> Column:
        return F.size(F.filter(array_col, lambda value: value == target)).cast("long")

    turn_roles = F.transform("rows", lambda row: row.dropFields("text", "is_repeat"))
    next_rows = F.slice(
        F.array_append(turn_roles, F.col("next_row")), 2, F.size("rows")
    )
    diagnosed = select_with_barrier(
        select_with_barrier(parts, "conv", "part", "next_row", rows=F.col("rows")),
        "*",
        faults=F.transform("rows", detect_fault),
        seams=F.zip_with("rows", next_rows, check_transition),
    )
    return diagnosed.select(
        "conv",
        "part",
        "rows",
        F.aggregate("seams.missing", F.lit(0).cast("long"), F.try_add).alias("gaps"),
        *[count_matches("faults", name).alias(name) for name in FAULTS],
        count_matches("seams.is_illegal", True).alias("illegal"),
        F.concat_ws(
            "",
            F.zip_with("rows", "faults", to_shape_symbol),
            F.when(F.isnull("next_row"), END),
        ).alias("shape"),
    )


def _repair_parts(parts: DataFrame, moves: dict) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def compute_repairs(repair_keys: pa.Array) -> pa.Array:
        encoded_keys = repair_keys.dictionary_encode()
        repairs = []
        for entry, exit, *shape in encoded_keys.dictionary.to_pylist():
            [path] = find_min_cost_moves(
                [moves[symbol] for symbol in shape], int(entry), [int(exit)]
            )
            repairs.append((path.cost, path.audit, replay_edits(path)))
        return pa.array(repairs, _REPAIR_TYPE).take(encoded_keys.indices)

    def build_turn(source: Column) -> Column:
        row = F.get("rows", source.row)
        return F.struct(
            F.coalesce(source.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
            row.turn.alias("source_turn"),
        )

    return parts.withColumn(
        "repair", compute_repairs(F.concat("entry", "exit", "shape"))
    ).select(
        "conv.conv_id",
        "part",
        "is_whole",
        *COUNTS[:-1],
        "repair.cost",
        "repair.audit",
        F.transform("repair.sources", build_turn).alias("turns"),
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output into ``(conv_id, turn, role, text, ...)`` rows.

    Turns are renumbered consecutively from 0. ``source_turn`` is the original turn number, or null
    for an inserted turn. A conversation whose rows were all deleted yields no rows. For a long
    conversation, only the part sizes are shuffled to a single task.
    """
    conv = F.struct("conv_id").alias("conv")
    materialized = materialize(parts.select(conv, "part", "is_whole", "turns"))
    split_df = materialized.where("NOT is_whole")
    size = F.col("size")
    offset = F.sum(size).over(Window.partitionBy("conv").orderBy("part")) - size
    offsets = split_df.select("conv", "part", F.size("turns").alias("size")).withColumn(
        "start", offset
    )
    whole_df = materialized.where("is_whole")
    with_offsets = split_df.join(offsets, ["conv", "part"]).unionByName(
        whole_df, allowMissingColumns=True
    )
    rows = with_offsets.select(
        "conv", "start", F.posexplode("turns").alias("place", "row")
    )
    return rows.selectExpr("conv.conv_id", "zeroifnull(start) + place AS turn", "row.*")


def repair_reports(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, full ``audit`` and ``repaired_sha256``.

    The digest covers the turns formatted as ``role:text`` and joined by newlines. Partial digests
    cannot be merged, so the parts of a long conversation are streamed through one hasher in order.
    """
    lines = F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text))
    texts = parts.withColumn("text", F.array_join(lines, "\n"))
    whole_df = texts.where("is_whole").select(
        "conv_id", *COUNTS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    schema = whole_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_joined(group)}], arrow_schema
            )

    split_df = texts.where("NOT is_whole").drop("turns")
    sorted_parts = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return whole_df.union(sorted_parts.mapInArrow(merge_parts, schema))


def _joined(parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(COUNTS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        for name in COUNTS:
            totals[name] += 1 << 63 if part[name] is None else part[name]
        audits.append(part["audit"])
        if part["text"]:
            digest.update(f"{separator}{part['text']}".encode())
            separator = "\n"
    counts = {
        name: total if total < 1 << 63 else None for name, total in totals.items()
    }
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
