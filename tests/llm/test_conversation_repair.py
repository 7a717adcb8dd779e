"""Test conversation repair against exhaustive and best-first searches. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from clearwell.llm.auction import Arc, Auction
from clearwell.llm.conversation_repair import repair_conversations
from clearwell.llm.repair_lattice import START, EditCosts, RepairLattice
from clearwell.sources.tables import create_small_dataframe
from tests.llm.corpora import LONG_TEXT, add_conflicting_columns
from tests.llm.serial import group_by_conversation, repair_conversation, sha256

TURN_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def generate_random_turns(rng, conv_id, count):
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "User", "", None]
    )
    texts = [
        "",
        " \t\v",
        None,
        "Same.",
        "Same.",
        "Cut off",
        "Fine!\n",
        "¿Sí? ",
        "Dot. ",
    ]
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * count)] * 12]),
            rng.choice(roles),
            rng.choice([rng.choice(texts), f"Line {i}{rng.choice('..!? ')}"]),
        )
        for i in range(count)
    ]


def assert_matches_reference(spark, rows, costs=EditCosts(), **options):
    repairs = repair_conversations(
        add_conflicting_columns(create_small_dataframe(spark, rows, TURN_SCHEMA)),
        costs,
        **options,
    )
    expected = {
        conv_id: repair_conversation(turns, *costs)
        for conv_id, turns in group_by_conversation(rows).items()
    }

    reports = repairs.report().toArrow().to_pylist()
    assert len(reports) == len(expected)
    assert {r.pop("conv_id"): r for r in reports} == {
        k: r for k, (r, _) in expected.items()
    }
    expected_turns = [
        (conv_id, n, *turn)
        for conv_id, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    ]
    assert sorted(map(tuple, repairs.conversations().collect()), key=str) == sorted(
        expected_turns, key=str
    )


def enumerate_repairs(role_codes, inserts_left):
    """Yield (cost, audit string, resulting role codes) for every candidate edit sequence."""
    if not role_codes:
        yield 0, "", ""
    transitions = [("I", 2, role, role_codes) for role in "ua" if inserts_left]
    for code in role_codes[:1]:
        transitions.append(("D", 3, "", role_codes[1:]))
        if code != "x":
            transitions.append(("K", code.isupper(), code.lower(), role_codes[1:]))
            transitions += [
                ("R", 2 + code.isupper(), role, role_codes[1:]) for role in "ua"
            ]
    for edit, edit_cost, role, remaining in transitions:
        for cost, audit, roles in enumerate_repairs(
            remaining, inserts_left - (edit == "I")
        ):
            yield edit_cost + cost, edit + audit, role + roles


def test_auction_finds_shortest_paths_and_breaks_ties_by_label():
    arcs = [
        [Arc("a", 1, 1), Arc("c", 3, 3), Arc("b", 1, 2)],
        [Arc("a", 1, 0), Arc("b", 9, 3)],
        [Arc("a", 2, 3)],
        [],
    ]
    auction = Auction(arcs, [0] * 4)
    assert [auction.converge(node) for node in range(4)] == [3, 4, 2, 0]
    assert [arc.label for arc in auction.trace(0)] == ["b", "a"]


def test_lattice_finds_min_cost_repair_and_breaks_ties_lexicographically():
    lattice = RepairLattice(EditCosts())
    patterns = [
        (),
        *product("suaoxSUA"),
        *product("suaoxSUA", repeat=2),
        *product("sua", repeat=3),
    ]
    for role_codes in map("".join, patterns):
        valid_repairs = (
            r[:2]
            for r in enumerate_repairs(role_codes, 3)
            if re.fullmatch("(s?(ua)+)?", r[2])
        )
        route = lattice.routes(role_codes)[START]
        assert (route.price, "".join(step.edit for step in route.steps)) == min(
            valid_repairs
        )


def test_edits_match_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("bot", "Hi!"),
        ("user", "?"),
    ]
    turns_df = create_small_dataframe(
        spark, [(1, 2 * n, *message) for n, message in enumerate(messages)], TURN_SCHEMA
    )
    edits_df = (
        repair_conversations(turns_df)
        .edits()
        .sort("step")
        .drop("conv_id", "slice", "step")
    )
    assert list(map(tuple, edits_df.collect())) == [
        ("K", 0, 0, "system", None, 0, "system", "Be brief."),
        ("K", 1, 2, "user", "truncated", 1, "user", "Hi"),
        ("D", 3, 4, "user", "duplicate", None, "user", "Hi"),
        ("R", 2, 6, "bot", None, 2, "assistant", "Hi!"),
        ("K", 0, 8, "user", None, 3, "user", "?"),
        ("I", 2, None, None, None, 4, "assistant", ""),
    ]


def test_edge_case_rows_match_serial_reference(spark):
    rng = random.Random(0)
    sizes = {conv_id: rng.randint(1, 30) for conv_id in [None, *range(300)]}
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in generate_random_turns(rng, conv_id, size)
    ]
    assert_matches_reference(spark, [*rows, *rows[:40], (7, 3, "user", LONG_TEXT)])


@pytest.mark.parametrize(
    ("costs", "slice_rows"), [(EditCosts(), 7), (EditCosts(5, 1, 3, 4), 1)]
)
def test_long_conversations_are_repaired_in_slices(spark, oversized, costs, slice_rows):
    rng = random.Random(slice_rows)
    sizes = {None: 60, 0: 400, **{conv_id: conv_id for conv_id in range(1, 25)}}
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in generate_random_turns(rng, conv_id, size)
    ]
    blank_prefix_rows = [(30, turn, "user", "") for turn in range(20)] + [
        (30, 20, "system", "Late.")
    ]
    rows += [
        *blank_prefix_rows,
        *[(31, 0, "user", "Again.")] * 50,
        *[(32, 0, "user", None)] * 20,
    ]
    assert_matches_reference(spark, rows, costs, slice_rows=slice_rows)


def test_expected_conversations_without_rows_are_reported_as_empty(spark):
    expected_df = create_small_dataframe(
        spark, [(4, 0, "user", "Lost.")] * 2, TURN_SCHEMA
    )
    repairs = repair_conversations(expected_df.limit(0))
    assert repairs.report().count() == repairs.conversations().count() == 0
    assert list(map(tuple, repairs.report(expected_df).collect())) == [
        (4, *[0] * 6, "", sha256(""))
    ]
    assert repair_conversations(expected_df).report(expected_df).first().audit == "KDI"
