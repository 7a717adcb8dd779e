"""Repair chat logs into an optional system turn followed by alternating user and assistant turns.

Rows are kept, relabelled, deleted or inserted at minimum total cost, which :mod:`repair_lattice`
finds with an auction algorithm. The solver receives a one-letter code per row, never the text.

A short conversation is collected into one row with a single shuffle. A long one is sorted across
the cluster and split into slices, whose costs and edits are computed in parallel; only a few
boundary values are passed between adjacent slices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from clearwell.functions.literals import quoted
from clearwell.llm.frames import text_or_empty, with_rank
from clearwell.llm.repair_lattice import (
    DELETE,
    INSERT,
    MUST_GO,
    OTHER_ROLE,
    START,
    STATES,
    EditCosts,
    RepairLattice,
)
from clearwell.scale.hot_keys import join_nulls_equal
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

ScanFunction = Callable[[Iterable[dict]], Iterator[dict]]

FAULTS = ("blank", "duplicate", "truncated")

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SLICE_KEY = ["long_id", "slice"]
_STEPS_SCHEMA = (
    "array<struct<edit: string, cost: long, role: string, source: int, new_turn: long>>"
)
_BATCH_ROWS = 64


@dataclass(frozen=True)
class Repairs:
    """Edits for short conversations (``whole``) and, if there are any, long ones (``sliced``)."""

    whole: DataFrame
    sliced: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit. ``slice`` and ``step`` are the sort key within a conversation.

        ``edit`` is K (keep), R (relabel), D (delete) or I (insert), and has a ``cost``. ``turn``,
        ``old_role`` and ``fault`` describe the input row and are null for insertions. ``new_turn``,
        ``role`` and ``text`` describe the output row; ``new_turn`` is null for deletions.
        """
        slices_df = self.whole.select("conv_id", "slice", "edits")
        if self.sliced is not None:
            slices_df = slices_df.union(self.sliced.select(*slices_df.columns))
        steps_df = slices_df.select(
            "conv_id", "slice", F.posexplode_outer("edits").alias("step", "of")
        )
        return steps_df.select("conv_id", "slice", "step", "of.*")

    def conversations(self) -> DataFrame:
        """Return repaired rows: ``conv_id``, ``turn`` (contiguous from 0), ``role``, ``text``."""
        retained_df = self.edits().where(F.col("edit") != DELETE)
        return retained_df.select(
            "conv_id", F.col("new_turn").alias("turn"), "role", "text"
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation summarising its faults and edits.

        ``gaps`` counts missing turn numbers between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count faulty rows, and ``illegal`` counts invalid role
        transitions. ``audit`` concatenates the edit codes, and ``cost`` is their total cost.
        ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Hashing is
        sequential, so a long conversation's slices are streamed through a single task for it.

        Any ``conv_id`` in ``expected`` that has no rows is reported as an empty conversation.
        """
        digest = F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256")
        report_df = _with_slice_summaries(self.whole).select(
            "conv_id", *_COUNT_COLUMNS, "audit", digest
        )
        if self.sliced is not None:
            report_df = report_df.unionByName(
                _aggregate_slices(_with_slice_summaries(self.sliced))
            )
        if expected is None:
            return report_df
        missing_df = join_nulls_equal(
            expected.select("conv_id").distinct(),
            self._conv_ids(),
            ["conv_id"],
            "left_anti",
        )
        default_exprs = [
            *(f"0L AS {name}" for name in _COUNT_COLUMNS),
            "''",
            "sha2('', 256)",
        ]
        return report_df.union(missing_df.selectExpr("conv_id", *default_exprs))

    def _conv_ids(self) -> DataFrame:
        ids_df = self.whole.select("conv_id")
        return (
            ids_df
            if self.sliced is None
            else ids_df.union(self.sliced.select("conv_id").distinct())
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    slice_rows: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> Repairs:
    """Find minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Rows are ordered by turn, nulls first, with ties broken by role and then text. Each row is
    assigned the first fault that applies. A *blank* row contains only whitespace, and a *duplicate*
    has the same role and text as an earlier row (including exact copies); both must be deleted. A
    *truncated* row does not end in ``.``, ``!`` or ``?``. Among equal-cost repairs, the first in
    ASCII order is chosen.

    A null role or text is treated as empty, and rows with a null id form one conversation. There is
    no limit on text or conversation length, other columns are ignored, and empty input yields no
    repairs. ``slice_rows`` caps the rows collected into one slice and does not affect the result.
    """
    if min(costs) < 0 or costs.insert < 1 or slice_rows < 1:
        raise ValueError(
            "No cost may be negative, and insert and slice_rows must be positive"
        )
    normalised_df = turns.select(
        F.col(quoted(id_column)).alias("conv_id"),
        F.col(quoted(turn_column)).cast("long").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    ).withColumn("fault", _detect_text_fault(F.col("text")))

    long_counts_df = (
        normalised_df.groupBy("conv_id").count().where(F.col("count") > slice_rows)
    )
    long_ids_df = long_counts_df.select(
        "conv_id", F.monotonically_increasing_id().alias("long_id")
    )
    long_lookup = Lookup(long_ids_df, ["conv_id"], nulls_equal=True)
    short_df = _with_edits(
        _group_short_conversations(long_lookup.join(normalised_df, "left_anti")), costs
    )
    if not long_lookup.row_count:
        return Repairs(short_df, None)
    slices_df = _link_slices(_cut(long_lookup.join(normalised_df), slice_rows), costs)
    return Repairs(short_df, stored(_with_edits(slices_df, costs)))


def _detect_text_fault(text: Column) -> Column:
    last_char = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    return F.when(last_char == "", "blank").when(~last_char.isin(*".!?"), "truncated")


def _with_final_fault(row: Column, is_duplicate: Column) -> Column:
    """Set the row's fault to ``duplicate`` if ``is_duplicate`` is true, unless it is blank."""
    fault = F.when(
        is_duplicate & ~row.fault.eqNullSafe("blank"), "duplicate"
    ).otherwise(row.fault)
    return row.withField("fault", fault)


def _encode_row_letter(row: Column) -> Column:
    initial = F.substring(row.role, 1, 1)
    role_letter = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    row_letter = F.when(row.fault.isNull(), role_letter).when(
        row.fault == "truncated", F.upper(role_letter)
    )
    return row_letter.otherwise(MUST_GO)


def _with_letters(slices_df: DataFrame) -> DataFrame:
    return slices_df.withColumn(
        "letters", F.array_join(F.transform("rows", _encode_row_letter), "")
    )


def _group_short_conversations(df: DataFrame) -> DataFrame:
    """Collect each short conversation into a single standalone slice."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "fault"))
    )
    grouped_df = (
        df.repartition("conv_id").groupBy("conv_id").agg(sorted_rows.alias("rows"))
    )

    def flag_duplicate(row: Column, index: Column) -> Column:
        previous_rows = F.slice("rows", 1, index)
        is_duplicate = F.exists(
            previous_rows,
            lambda other: (other.text == row.text) & (other.role == row.role),
        )
        return _with_final_fault(row, is_duplicate)

    slice_defaults = {
        "slice": F.lit(0).cast("long"),
        "before": F.lit(None).cast("struct<turn: long, role: string>"),
        "state": F.lit(START),
        "first_turn": F.lit(0).cast("long"),
        "onward_prices": F.lit(None).cast("array<long>"),
    }
    return _with_letters(
        grouped_df.withColumns(
            {"rows": F.transform("rows", flag_duplicate), **slice_defaults}
        )
    )


def _cut(df: DataFrame, slice_rows: int) -> DataFrame:
    """Split long conversations into consecutively numbered slices.

    No step collects an entire conversation into a single task.
    """
    numbered_df = df.withColumns(
        {"all": F.lit(0), "number": F.monotonically_increasing_id()}
    )
    ranked_df, _ = with_rank(
        stored(numbered_df), "all", ["long_id", "turn", "role", "text", "number"]
    )
    dedup_key = F.concat(
        F.octet_length("role").cast("string"), F.lit(":"), "role", "text"
    )
    ranked_df = ranked_df.withColumn("said", F.unhex(F.sha2(dedup_key, 256)))
    duplicates_df = (
        ranked_df.groupBy("long_id", "said")
        .agg(F.min("rank").alias("first_rank"), F.count("*").alias("times"))
        .where("times > 1")
    )
    is_duplicate = F.coalesce(F.col("rank") > F.col("first_rank"), F.lit(False))
    row = _with_final_fault(
        F.struct("turn", "role", "text", "fault"), is_duplicate
    ).alias("row")
    slices_df = (
        Lookup(duplicates_df, ["long_id", "said"])
        .join(ranked_df, "left")
        .groupBy("conv_id", "long_id", F.expr(f"rank DIV {slice_rows} AS slice"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", row)))["row"].alias("rows"))
    )
    return stored(_with_letters(slices_df))


def _link_slices(slices_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each slice's remaining costs, entry state, preceding row and first turn number."""
    terminal_prices = [route.price for route in RepairLattice(costs).routes("")]

    def propagate_prices_backward(summaries: Iterable[dict]) -> Iterator[dict]:
        prices = None
        for summary in summaries:
            yield {**summary, "onward_prices": prices}
            exit_costs = list(
                zip(summary["crossings"], prices or terminal_prices, strict=True)
            )
            prices = [
                min(
                    cost_to_exit[state] + remaining
                    for cost_to_exit, remaining in exit_costs
                )
                for state in STATES
            ]

    def compute_outcomes(
        lattice: RepairLattice, letters: str, prices: list[int] | None
    ) -> list[list[int]]:
        routes = lattice.routes(letters, prices)
        return [
            [route.exit, sum(step.edit != DELETE for step in route.steps)]
            for route in routes
        ]

    def propagate_state_forward(summaries: Iterable[dict]) -> Iterator[dict]:
        state, first_turn, previous_row = START, 0, None
        for summary in summaries:
            yield {
                **summary,
                "state": state,
                "first_turn": first_turn,
                "before": previous_row,
            }
            state, turn_count = summary["outcomes"][state]
            first_turn = first_turn + turn_count
            previous_row = summary["last"]

    matrix_type = "array<array<long>>"
    last_row = F.element_at("rows", -1).dropFields("text", "fault").alias("last")
    crossing_costs = _make_lattice_udf(
        RepairLattice.crossing_costs, matrix_type, costs
    )("letters")
    summaries_df = slices_df.select(
        *_SLICE_KEY, "letters", last_row, crossing_costs.alias("crossings")
    )
    boundary_type = "struct<turn: long, role: string>"
    prices_schema = (
        f"slice long, letters string, last {boundary_type}, onward_prices array<long>"
    )
    summaries_df = _scan_slices(
        summaries_df, F.desc("slice"), propagate_prices_backward, prices_schema
    )
    # Letter strings are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = int(
        slices_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    summaries_df = summaries_df.repartition(num_partitions, *_SLICE_KEY)
    outcomes = _make_lattice_udf(compute_outcomes, matrix_type, costs)(
        "letters", "onward_prices"
    )
    links_schema = f"slice long, onward_prices array<long>, state int, first_turn long, before {boundary_type}"
    links_df = _scan_slices(
        summaries_df.withColumn("outcomes", outcomes),
        F.asc("slice"),
        propagate_state_forward,
        links_schema,
    )
    return slices_df.join(links_df, _SLICE_KEY)


def _with_edits(slices_df: DataFrame, costs: EditCosts) -> DataFrame:
    def trace_edit_steps(
        lattice: RepairLattice,
        letters: str,
        prices: list[int] | None,
        state: int,
        turn: int,
    ) -> list[tuple]:
        steps, source_index = [], 0
        for step in lattice.routes(letters, prices)[state].steps:
            consumes_row = step.edit != INSERT
            emits_row = step.edit != DELETE
            steps.append(
                (
                    *step,
                    source_index if consumes_row else None,
                    turn if emits_row else None,
                )
            )
            source_index = source_index + consumes_row
            turn = turn + emits_row
        return steps

    def build_edit_struct(step: Column) -> Column:
        row = F.get("rows", step.source)
        return F.struct(
            *(step[name].alias(name) for name in ("edit", "cost")),
            row.turn.alias("turn"),
            row.role.alias("old_role"),
            row.fault.alias("fault"),
            step.new_turn.alias("new_turn"),
            F.coalesce(step.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
        )

    steps = _make_lattice_udf(trace_edit_steps, _STEPS_SCHEMA, costs)(
        "letters", "onward_prices", "state", "first_turn"
    )
    return slices_df.withColumn("steps", steps).withColumn(
        "edits", F.transform("steps", build_edit_struct)
    )


def _with_slice_summaries(slices_df: DataFrame) -> DataFrame:
    """Add each slice's counts, audit string and repaired lines."""

    def build_pairwise_sum_sql(metric_sql: str) -> str:
        previous_row = (
            "if(place = 0, before, struct(rows[place - 1].turn, rows[place - 1].role))"
        )
        pairs = f"transform(rows, (b, place) -> struct({previous_row} AS a, b))"
        return f"aggregate({pairs}, 0L, (total, pair) -> try_add(total, {metric_sql}))"

    role_transition = "left(pair.a.role, 1) || left(pair.b.role, 1)"
    gap_size = (
        "if(pair.b.turn > pair.a.turn, try_subtract(pair.b.turn - 1, pair.a.turn), 0)"
    )
    retained_edits = f"filter(edits, e -> e.edit != '{DELETE}')"
    summary_exprs = {
        "gaps": build_pairwise_sum_sql(gap_size),
        **{
            name: f"bigint(size(filter(rows, r -> r.fault = '{name}')))"
            for name in FAULTS
        },
        "illegal": build_pairwise_sum_sql(
            f"if(({role_transition}) NOT IN ('su', 'ua', 'au'), 1, 0)"
        ),
        "cost": "aggregate(steps.cost, 0L, (total, cost) -> total + cost)",
        "audit": "array_join(steps.edit, '')",
        "lines": f"transform({retained_edits}, e -> e.role || ':' || e.text)",
    }
    return slices_df.withColumns(
        {name: F.expr(sql) for name, sql in summary_exprs.items()}
    )


def _aggregate_slices(summaries_df: DataFrame) -> DataFrame:
    def compute_audit_and_digest(summaries: Iterable[dict]) -> Iterator[dict]:
        hasher = hashlib.sha256()
        audits = []
        separator = b""
        for summary in summaries:
            audits.append(summary["audit"])
            for line in summary["lines"]:
                hasher.update(separator + line)
                separator = b"\n"
        yield {
            **summary,
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }

    lines_df = summaries_df.select(
        *_SLICE_KEY, "audit", F.col("lines").cast("array<binary>")
    )
    digests_df = _scan_slices(
        lines_df,
        F.asc("slice"),
        compute_audit_and_digest,
        "audit string, repaired_sha256 string",
    )
    counts_df = summaries_df.groupBy("conv_id", "long_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return counts_df.join(digests_df, "long_id").drop("long_id")


def _make_lattice_udf(
    solve: Callable, return_type: str, costs: EditCosts
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``solve`` with a per-task lattice and each row's arguments."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def solve_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = RepairLattice(costs)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()), strict=True)
            yield pa.array([solve(lattice, *row) for row in rows], arrow_type)

    # Mark as nondeterministic so Spark does not duplicate the call in pushed-down filters.
    lattice_udf = F.arrow_udf(solve_all, return_type).asNondeterministic()
    return lambda *args: lattice_udf(F.struct(*args))


def _scan_slices(
    slices_df: DataFrame, order: Column, scan_fn: ScanFunction, output_ddl: str
) -> DataFrame:
    """Stream each long conversation's slices through ``scan_fn``, sorted by ``order``."""
    schema = DataType.fromDDL(f"long_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = (
            row
            for _, group in groupby(rows, itemgetter("long_id"))
            for row in scan_fn(group)
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_df = slices_df.repartition("long_id").sortWithinPartitions("long_id", order)
    return sorted_df.mapInArrow(scan_partition, schema)
